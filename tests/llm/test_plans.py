"""Test the query plan properties that keep the corpus operators efficient at scale."""

import re

import pytest

from storepulse.llm.byte_pairs import BytePairCodec
from storepulse.llm.decontamination import Benchmark
from storepulse.llm.personal_data.detector import Detector
from storepulse.llm.queries import read_table
from storepulse.llm.repeated_substrings import remove_repeated_substrings


@pytest.fixture
def docs(spark, small_folder):
    """Yield the sample documents with automatic broadcast joins disabled to mimic large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield read_table(spark, small_folder, "documents")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scans_prune_columns_call_kernel_once_and_avoid_shuffles(
    spark, docs, small_folder, capsys
):
    benchmark = Benchmark(read_table(spark, small_folder, "benchmark"))
    for scan in (
        Detector.default().find,
        benchmark.matches,
        BytePairCodec.from_file().round_trip,
    ):
        scan(docs).explain()
        plan = capsys.readouterr().out
        assert "Exchange" not in plan and plan.count("text_kernel") == 1
        assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
            "doc_id:bigint,text:string"
        ]


def test_substring_dedup_shuffles_full_texts_once(docs, capsys):
    result = remove_repeated_substrings(docs)
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert final_plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
    assert re.search(r"ReusedExchange.*text#", final_plan)
