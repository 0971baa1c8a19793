"""Synthetic input tables for the tests. All names, phone numbers and addresses are fictitious, and
invalid values and malformed files are included intentionally."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from storepulse.sources.sheets import SHEETS, Sheet
from storepulse.sources.uploads import UPLOAD_SCHEMA
from storepulse.thresholds import PUBLISHED_TYPE, Thresholds

SCHEMAS = {
    **{sheet.table: sheet.schema for sheet in SHEETS},
    "lead_edits": "edit_id bigint, lead_id bigint, editado timestamp_ntz, borrado boolean,"
    " tienda string, aprobacion string, estado string",
    "export_files": UPLOAD_SCHEMA,
    "header_map": "archivo string, encabezado string, columna string, requerida boolean,"
    " alterno boolean",
    "threshold_sets": "escenario string, "
    + PUBLISHED_TYPE[len("struct<") : -1].replace(":", ""),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

WEEKS = [date(2026, 10, 19) + timedelta(weeks=n) for n in range(4)]

_MISSING_VALUES = [None, "", "N/A", "null"]
_COUNTS = ["0"] * 6 + [
    "1",
    "2",
    "3",
    "7",
    "-1",
    "-0",
    " 2.5\t",
    "1e1",
    ".5",
    "1,5",
    "5d",
    "inf",
]
_STORES = (
    ["Norte"] * 12
    + ["Sur", "Este"] * 3
    + ["0", " ", "norte", "Nórte ", "Nrte", "Ñandú 😀"]
)
_STORES += ["Ñandú \ufffd", 'Río "Anexo", 2', 'RIO\xa0 "anexo", 2']
_MISTYPED_STORES = [
    "NORTE",
    "Nort",
    "Nortes",
    "Morte",
    "Nrote",
    "Su",
    "Sr",
    "x",
    "  ",
    "nandu ?",
    "Oeste",
]
_VALUES_BY_COLUMN = {
    "tienda": _STORES,
    "anio": ["2025"] * 5
    + ["2026"] * 8
    + ["2023", "2026.9", " 2025 ", "26", "0.5", "s/a", "1e19"],
    "mes": "Enero Febrero Marzo Junio Julio Agosto Setiembre Diciembre Septiembre enero".split(),
    "efectividad": ["45%", " 66.7 % ", "\xa012\t%%", "12,5%", "1 2%", "-3", "%"],
    "ejecutivo": ["Ana"] * 4 + ["Beto", "Íñigo", "0", " ", "😀", "\ufffd"],
    "fecha": [
        "2026-01",
        "2026-02",
        "2026-03",
        "2026-03-01",
        "15/01/2026",
        "2026-3",
        "#N/A N/A",
    ],
    "kpi": [
        "0.95",
        "0.55",
        "0.75",
        "0.4",
        "0.39",
        "0.125",
        "0.625",
        "1",
        "85%",
        "-0.004",
        "0",
    ],
    "aprobacion": ["AUTORIZADO"] * 16 + ["autorizado", "AUTORIZADO ", "PENDIENTE"],
    "estado": ["CRM"] * 10
    + ["Demostracion"] * 8
    + ["Ventas", "Perdido", "Cotización", "0"],
    "cultivos": [
        "Arroz",
        "Arroz,Maíz",
        " Maíz , Arroz,Arroz",
        "Papa,N/A,,Vid,Arroz",
        ",",
        "\tVid",
    ]
    + ["Otro: ají, papa", "arroz", "Vid", "Café", "Cacao", "Soya,Papa"],
    "hectareas": ["14", "15", "3.5", "0", "-2", "120", " 8 ", "8 ha", "12,5", "1e999"],
    "telefono": [f"000-{n:03d}" for n in range(150)]
    + ["000 001", "sin teléfono", "1.#IND"],
    "correo": [f"p{n}@campo.example" for n in range(400)]
    + [" P1@CAMPO.EXAMPLE", "sin correo"],
    "roi_meses": ["12", "12.0", "6", "18", "24", "0", "-0", "9", "36", "un año", "7"],
    "intencion_compra": ["Sí", "Sí", "Sí", "Si", "No", "Tal vez"],
    "limitantes_compra": [
        "Precio",
        "Precio,Crédito",
        "Crédito , Precio,Precio",
        "A,B,Precio,NA",
    ]
    + [
        "Otro: duda sobre el seguro",
        "Otro: teme por los seguros, en la feria",
        "Otro:",
    ],
    "notas": [
        'dijo "sí", y no',
        "dos\nlíneas",
        "tres\r\n\r\nlíneas",
        "c:\\fotos\\",
        '"',
        " x ",
    ],
}
_ANSWERS = ["a", "A", "a ", "0", "b", "c", "d", "é", "😀", "\ufffd", "${x}"]


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns default to null."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to Parquet. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def make_settings_tables() -> dict[str, list[dict]]:
    header_map = [
        {
            "archivo": sheet.file_name,
            "encabezado": header,
            "columna": field.name,
            "requerida": field.required,
            "alterno": header != field.header,
        }
        for sheet in SHEETS
        for field in sheet.fields
        for header in (field.header, _header_alias(field.name))
    ]
    scenarios = {
        "vigente": Thresholds(),
        "ceros": Thresholds(0.0, 0.0, 0, 0, 0.0, 50.0, 0.0, 0.0, 0, 0.0, 0.0),
        "al revés": Thresholds(0.7, 0.4, 1, 3, 13.0, 5.0, 20.0, 40.0, 1, 6.0, 12.0),
    }
    threshold_sets = [
        {"escenario": name, **thresholds.published()}
        for name, thresholds in scenarios.items()
    ]
    return {"header_map": header_map, "threshold_sets": threshold_sets}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sizes = (400, 300, 900, 400, 150)
    sheets = {
        sheet.table: generate_edge_case_rows(rng, sheet, size)
        for sheet, size in zip(SHEETS, sizes)
    }
    for row in sheets["rep_kpis"][::2]:
        row |= {
            name: str(rng.randrange(1, 5)) for name in row if name.startswith("meta")
        }
    for row, name in zip(
        sheets["crm_leads"][::7] + sheets["field_visits"][::7], _MISTYPED_STORES * 9
    ):
        row["tienda"] = name
    event_tables = {
        "lead_edits": _generate_edge_case_edits(rng),
        "export_files": _generate_edge_case_uploads(rng),
    }
    return sheets | event_tables | make_settings_tables()


def _header_alias(column: str) -> str:
    return f'{column}, "bis"'


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from a small set of timestamps to produce ties and exact 30, 60 or 90-day gaps."""
    day = datetime(2026, 3, 1) + timedelta(
        days=rng.choice([0, 1, 30, 60, 90, 122, 200, 290])
    )
    return day + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))


def _random_cell(
    rng: random.Random, column: str, dtype: str = "string", numeric: bool = False
):
    if dtype == "bigint":
        return rng.choice([7, rng.randrange(400), rng.randrange(400)])
    if dtype == "timestamp_ntz":
        return _random_timestamp(rng) if rng.random() < 0.9 else None
    is_missing = rng.random() < (0.6 if column in ("telefono", "correo") else 0.08)
    candidates = _VALUES_BY_COLUMN.get(column, _COUNTS if numeric else _ANSWERS)
    return rng.choice(_MISSING_VALUES if is_missing else candidates)


def generate_edge_case_rows(rng: random.Random, sheet: Sheet, size: int) -> list[dict]:
    rows = [
        {
            field.name: _random_cell(rng, field.name, field.type, field.numeric)
            for field in sheet.fields
        }
        for _ in range(size)
    ]
    if sheet.fields[1].name == "lead_id":
        for row in rows[::9]:
            row["lead_id"] = None
    rows += rows[:1] * (size // 10) + rows[: size // 10]
    rng.shuffle(rows)
    return rows


def _generate_edge_case_edits(rng: random.Random) -> list[dict]:
    edits = []
    for edit_id in rng.sample(range(1000), 500):
        is_deletion = rng.random() < 0.15
        state = {
            name: _random_cell(rng, name) for name in ("tienda", "aprobacion", "estado")
        }
        edits.append(
            {
                "edit_id": edit_id,
                "lead_id": rng.choice(
                    [7, rng.randrange(350, 450), rng.randrange(350, 450)]
                ),
                "editado": _random_timestamp(rng),
                "borrado": is_deletion,
                **({} if is_deletion else state),
            }
        )
    return edits + rng.sample(edits, 60)


def to_csv_text(header: list[str], records: list[list], newline: str = "\n") -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = text.startswith('"') or any(c in text for c in ",\r\n")
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return "".join(
        ",".join(map(format_field, record)) + newline for record in [header, *records]
    )


def _generate_edge_case_file(
    rng: random.Random, sheet: Sheet, fault: str | None
) -> bytes:
    fields = [f for f in sheet.fields if f.required or rng.random() < 0.85]
    if fault == "lacks a column":
        fields = [f for f in fields if f.name not in sheet.required[:2]]
    rng.shuffle(fields)
    header = [rng.choice([f.header, f.header, _header_alias(f.name)]) for f in fields]
    header += [rng.choice(["Sobrante", "", header[0]])]
    rows = generate_edge_case_rows(
        rng, sheet, 0 if fault == "only a header" else rng.choice([12, 40, 40])
    )
    records = [[row[f.name] for f in fields] + ["x"] for row in rows]
    records = [record[: rng.choice([3] + [99] * 9)] for record in records] + [
        [],
        [""] * 3,
    ]
    if fault == "long record":
        records.insert(0, ["x"] * (len(header) + 1))
    text = to_csv_text(header, records, rng.choice(["\n", "\r\n"]))
    text = {"cut off": text + 'x,"sin cerrar\n', "empty": "\r\n"}.get(fault, text)
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace")


def _generate_edge_case_uploads(rng: random.Random) -> list[dict]:
    faults = {
        ("Costa", 1, 2): "cut off",
        ("Costa", 3, 3): "lacks a column",
        ("Sierra/Alta", 0, 0): "long record",
        ("Sierra/Alta", 2, 1): "absent",
        ("Selva", 0, 3): "empty",
        ("Selva", 0, 2): "lacks a column",
        ("Costa", 0, 4): "only a header",
        **{
            ("Sierra/Alta", 3, sheet_index): "only a header" for sheet_index in range(5)
        },
    }
    uploads = [("Perdida", WEEKS[0], "crm.csv", 0, b"Tienda\nNorte\n")]
    for zone, num_weeks in {"Costa": 4, "Sierra/Alta": 4, "Selva": 1}.items():
        for week_index, week in enumerate(WEEKS[:num_weeks]):
            for sheet_index, sheet in enumerate(SHEETS):
                fault = faults.get((zone, week_index, sheet_index))
                if fault == "absent":
                    continue
                # The superseded upload is valid if the latest has a fault; otherwise it may be truncated.
                superseded = _generate_edge_case_file(
                    rng, sheet, None if fault else rng.choice([None, "cut off"])
                )
                if fault or rng.random() < 0.3:
                    uploads.append(
                        (zone, week, sheet.file_name, rng.choice([0, 1]), superseded)
                    )
                uploads.append(
                    (
                        zone,
                        week,
                        sheet.file_name,
                        1,
                        _generate_edge_case_file(rng, sheet, fault),
                    )
                )
                if rng.random() < 0.2:
                    uploads.append((zone, week, sheet.file_name, 0, superseded))
    return [
        {
            "file_id": file_id,
            "zona": zone,
            "semana": week,
            "archivo": name,
            "subido": datetime(2026, 11, 9, hour),
            "contenido": content,
        }
        for file_id, (zone, week, name, hour, content) in enumerate(uploads)
    ]
