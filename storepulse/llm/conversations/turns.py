"""Number and hash conversation turns so that downstream steps don't have to shuffle their text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tasks import sanitize_text
from storepulse.operators.ordered import OrderedGroups
from storepulse.operators.skew import join_lookup, union_all
from storepulse.storage.scratch import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def number_turns(conversations: DataFrame, with_texts: bool = False) -> DataFrame:
    """Return each turn's `conv_id`, `depth`, `digest` of role and text, and word count (`words`).

    Depths start at 1, ordered by `turn` (nulls first) with ties broken by role and then text.
    Duplicate rows count as separate turns. Every conversation also gets an empty root row at depth
    0. A null role or text is treated as empty, and long texts are not truncated. Rows with a null
    `conv_id` are dropped, and other columns are ignored. Set `with_texts` to keep `role` and `text`.
    """
    turns = conversations.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64("conv_id", "turn").alias("place"),
        *(sanitize_text(column).alias(column) for column in ("role", "text")),
    )
    duplicate_keys = turns.groupBy("place").count().filter("count > 1")
    hashed_turns = join_lookup(turns, duplicate_keys, ["place"], "left").select(
        "conv_id",
        "turn",
        F.expr("if(count > 1, struct(role, text), NULL) AS tie"),
        F.monotonically_increasing_id().alias("row"),
        F.expr("unhex(sha2(concat_ws(':', length(role), role, text), 256)) AS digest"),
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("words"),
        *(("role", "text") if with_texts else ()),
    )
    order_cols = ["turn", "tie", "row"]
    numbered = OrderedGroups.of(
        stage(hashed_turns, "turns"), ["conv_id"], order_cols
    ).numbered("depth")
    numbered = stage(numbered.result().drop(*order_cols), "numbered-turns")
    roots = numbered.filter("depth = 1").selectExpr(
        "conv_id", "0L AS depth", "0L AS words"
    )
    return union_all([roots, numbered])
