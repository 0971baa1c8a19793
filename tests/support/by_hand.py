"""Naive reference implementations of cell, file and graph logic, used to verify the Spark jobs."""

from functools import cache
from itertools import pairwise

from storepulse.sources.sheets import SHEETS, Sheet
from tests.support.compare import run_reference_query, read_table

# Cell values treated as missing, in addition to null. The first is the empty string.
MISSING_TOKENS = (
    "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|"
    "<NA>|N/A|NA|NULL|NaN|None|n/a|nan|null"
).split("|")


def text(cell):
    return None if cell in MISSING_TOKENS else cell


def number(cell):
    stripped = (cell or "").strip(" \t\n\r\f\v")
    if not set(stripped) <= set("0123456789+-.eE"):
        return None
    try:
        value = float(stripped)
    except ValueError:
        return None
    return value if abs(value) != float("inf") else None


def choices(cell):
    if cell is None or cell.startswith("Otro:"):
        return set()
    return {token.strip(" ") for token in cell.split(",")} - set(MISSING_TOKENS)


def normalize_phone(cell):
    digits = "".join(c for c in text(cell) or "" if c in "0123456789")
    return digits if digits.strip("0") else None


def decode(content: bytes) -> tuple[str, str]:
    try:
        decoded = content.decode("utf-8")
    except UnicodeDecodeError:
        return "latin-1", content.decode("latin-1")
    return (
        ("utf-8-bom", decoded[1:]) if decoded[:1] == "\N{BOM}" else ("utf-8", decoded)
    )


@cache
def parse(content: str) -> list[list[str]] | None:
    """Parse CSV text into rows, header first. Return None if it is empty or malformed."""
    table, record, state = [], [[]], "start"
    for position, char in enumerate(content + "\n"):
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            record[-1].append(char)
            state = "quoted"
        elif state == "start" and char == '"':
            state = "quoted"
        elif char == ",":
            record.append([])
            state = "start"
        elif char == "\n":
            if len(record) > 1 or state != "start":
                table.append(["".join(field) for field in record])
            record, state = [[]], "start"
        elif content[position : position + 2] != "\r\n":
            record[-1].append(char)
            state = "plain"
    if state == "quoted" or not table or any(len(row) > len(table[0]) for row in table):
        return None
    return table


class ReferenceUploads:
    def __init__(self, data_dir: str):
        self.files = read_table(data_dir, "export_files")
        self.header_map = read_table(data_dir, "header_map")
        self.columns = {
            (h["archivo"], h["encabezado"]): h["columna"] for h in self.header_map
        }
        self.folders = sorted({(file["zona"], file["semana"]) for file in self.files})
        oldest_first = sorted(
            self.files, key=lambda file: (file["subido"], file["file_id"])
        )
        self.current = {(f["zona"], f["semana"], f["archivo"]): f for f in oldest_first}

    def file(self, folder, sheet: Sheet):
        return self.current.get((*folder, sheet.file_name))

    def table(self, folder, sheet: Sheet):
        file = self.file(folder, sheet)
        return file and parse(decode(file["contenido"])[1])

    def bound(self, folder, sheet: Sheet) -> list:
        return [
            self.columns.get((sheet.file_name, h)) for h in self.table(folder, sheet)[0]
        ]

    def status(self, folder, sheet: Sheet) -> tuple[str, str | None]:
        if not self.table(folder, sheet):
            return "broken" if self.file(folder, sheet) else "no_file", None
        mappings = [h for h in self.header_map if h["archivo"] == sheet.file_name]
        missing = {h["columna"] for h in mappings if h["requerida"]} - {
            *self.bound(folder, sheet)
        }
        return ("lacks_columns", ",".join(sorted(missing))) if missing else ("ok", None)

    def accepted(self, *sheets: Sheet) -> list:
        """Return the folders in which all the given sheets pass validation."""
        return [
            f for f in self.folders if all(self.status(f, s)[0] == "ok" for s in sheets)
        ]

    def records(self, folder, sheet: Sheet) -> list[dict]:
        columns = self.bound(folder, sheet)
        padded = (row + [""] * len(columns) for row in self.table(folder, sheet)[1:])
        return [
            {name: row[columns.index(name)] for name in columns if name}
            for row in padded
        ]

    @cache
    def query(self, name: str, *folders, sheets=SHEETS) -> list[dict]:
        """Run a query's reference SQL with each sheet unioned across the given folders."""
        tables = {
            sheet.table: [
                {column: record.get(column) for column in sheet.dashboard_columns}
                for folder in folders
                for record in self.records(folder, sheet)
            ]
            for sheet in sheets
        }
        return run_reference_query(name, tables)

    def zone_summaries(self):
        """Yield the row count and control total per dataset for each zone's latest valid folder."""
        for folder in dict(self.accepted(*SHEETS)).items():
            for dataset, name, column in [
                ("resultados", "clean_results", "ventas"),
                ("kpi_ejecutivos", "clean_kpi", "kpi"),
                ("funnel", "store_funnel", "ventas_potenciales"),
                ("rojas", "alerts", "valor"),
                ("ambar", "alerts", "valor"),
                ("mercado", "market_profile", "valor"),
            ]:
                rows = [
                    r
                    for r in self.query(name, folder)
                    if r.get("nivel") in (None, dataset)
                ]
                yield *folder, dataset, len(rows), sum(row[column] for row in rows)


def successive_folder_pairs(folders: list) -> list:
    """Return consecutive (earlier, later) folder pairs within each zone. Input must be sorted."""
    return [
        (earlier, later)
        for earlier, later in pairwise(folders)
        if earlier[0] == later[0]
    ]


def connected_components(edges) -> list[set]:
    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    components = []
    while neighbours:
        visited, frontier = set(), {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - visited
            )
        components.append(visited)
    return components
