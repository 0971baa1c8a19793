"""A few synthetic rows per sheet, with hand-calculated expected results for each report."""

import csv
from datetime import date, datetime

from storepulse.thresholds import Thresholds
from tests.support.made_up import SCHEMAS

_SHEETS = {
    "store_results": """
tienda,anio,mes,ventas,meta,crm,tiempo_venta,efectividad,registrado
A,2025,Enero,2,4,5,10,50%,2025-02-04
A,2025,Diciembre,0,1,1,,,2026-01-20
A,2026,Enero,0,2,3,,,2026-01-15
A,2026,Marzo,3,2,4,20,,2026-04-02
A,2026.0,Marzo,3,2,4,20,,2026-04-09
A,2026,Abril,nada,2,,,,
B,26,Enero,1,0,2,,"1,5%",2026-02-06
B,s/a,Septiembre,1,0,2,,,2026-02-06
""",
    "rep_kpis": """
tienda,ejecutivo,fecha,kpi,demos,meta_demos
A,Ana,2026-01,0.75,3,2
A,Ana,2026-02,0.25,1,6
A,Ana,2026-03,85%,9,0
A,Beto,2026-02,0.5,,
A,Beto,2026-3,1,,
""",
    "crm_leads": """
lead_id,tienda,aprobacion,estado,procedencia_cliente,cultivos,hectareas,creado
1,A,AUTORIZADO,CRM,Feria,"Vid, Arroz",10,2026-01-10
2,A,AUTORIZADO,Ventas,Web,Arroz,8 ha,2026-01-31
3,Óvalo,AUTORIZADO,CRM,Web,,,2026-02-01
4,Ovalo,AUTORIZADO,Ventas,,,,
5,Óvalo,PENDIENTE,CRM,Radio,Otro: ají,3,2026-02-20
""",
    "field_visits": """
visit_id,lead_id,tienda,ventas_potenciales,roi_meses,intencion_compra,limitantes_compra,visitado
1,1,A,4,12,No,"Precio,Crédito",2026-01-12
2,1,A,2,12.0,Sí,"Crédito,Precio",2026-11-01
3,2,a,n/a,6,Sí,Precio,2026-02-02
4,,C,12,pronto,,Viento,
""",
    "closed_deals": """
deal_id,lead_id,tienda,cerrado
1,2,A,2026-04-01
2,3,A,2026-01-31
""",
    "lead_edits": """
edit_id,lead_id,editado,borrado,estado
1,1,2026-11-10,,CRM
2,1,2026-11-11,,CRM
3,1,2026-11-14,,Ventas
4,2,2026-11-10,,CRM
5,3,2026-11-10,yes,
""",
}
_PARSERS = {"bigint": int, "timestamp_ntz": datetime.fromisoformat, "string": str}


def tables() -> dict[str, list[dict]]:
    def parse_rows(table, csv_text):
        dtypes = dict(column.split() for column in SCHEMAS[table].split(","))
        for row in csv.DictReader(csv_text.strip().splitlines()):
            flags = {"borrado": bool(row.pop("borrado"))} if "borrado" in row else {}
            yield {
                name: _PARSERS[dtypes[name]](cell) for name, cell in row.items() if cell
            } | flags

    strict_scenario = {
        "escenario": "estricto",
        **Thresholds(meses_sin_venta_critico=1).published(),
    }
    return {
        table: list(parse_rows(table, csv_text)) for table, csv_text in _SHEETS.items()
    } | {"threshold_sets": [strict_scenario]}


JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
_TENTH = datetime(2026, 11, 10)
_FOURTEENTH = datetime(2026, 11, 14)
_NO_ACTIVITY = (0, 0, 0, 0, None)

# Store A triggers alerts B4 and A4; its rep Ana triggers B2 and A3.
EXPECTED_RESULTS = {
    "activity_alerts": [("ambar", "B4", "A", 1, 4), ("rojas", "A4", "A", 0, 4)],
    "alert_evidence": [
        ("B4", "A", None, "store_results", "Abril", "nada", True),
        ("A4", "A", None, "store_results", "Abril", None, True),
        *(
            (tipo, "A", "Ana", "rep_kpis", "2026-02", "0.25", False)
            for tipo in ("A3", "B2")
        ),
        *(
            (tipo, "A", "Ana", "rep_kpis", "2026-03", "85%", True)
            for tipo in ("A3", "B2")
        ),
    ],
    "barrier_pairs": [("Crédito", "Precio", 2, 2, 3, 4 / 3, 1)],
    "conversion_rates": [
        ("A", 1, 0, 1, 6, 100, 0),
        ("Óvalo", 1, 0, 0, 0, 0, 0),
        ("Ovalo", 0, 0, 1, 0, 0, 0),
    ],
    # Visit stores "a" and "C" are at edit distance 1 from "A". Óvalo is merged despite having no results.
    "corrected_conversion_rates": [
        ("A", 1, 0, 1, 18, 100, 0),
        ("Óvalo", 1, 0, 1, 0, 100, 0),
    ],
    "crop_bundles": [("Arroz", 1, 2, 1), ("Vid", 1, 1, 0.5), ("Arroz,Vid", 2, 1, 0.5)],
    "crop_demand": [("Arroz", 2, 1, 1, 5), ("Vid", 1, 0, 1, 5)],
    "eligible_reps": [("Ana", "A", 3)],
    "field_potential_tiers": [
        ("A", 2, 2, 6, "medio", True),
        ("a", 1, 0, 0, "bajo", False),
        ("C", 1, 1, 12, "alto", False),
    ],
    "fill_zero": [
        ("A", 2025, 2, 0, 0, 0, 2, 1),
        ("A", 2026, 4, 1, 0, 1, 4, 2),
        ("B", 26, 1, 0, 0, 0, 1, 1),
    ],
    "follow_up_list": [(1, "A", date(2026, 11, 1), 8)],
    "intent_by_payback": [
        (6, 1, 1, 1, 1, 1),
        (12, 2, 2, 1, 0.5, 2 / 3),
        (None, 1, 0, 0, None, None),
    ],
    "kpi_drop": [("Ana", "A", "2026-03", 0.25, 0, 25)],
    "kpi_history": [
        ("Ana", "A", 1, "2026-01", 0.75, None, None, 0),
        ("Ana", "A", 2, "2026-02", 0.25, 0.75, 50, 1),
        ("Ana", "A", 3, "2026-03", 0, 0.25, 25, 2),
        ("Beto", "A", 1, "2026-02", 0.5, None, None, 0),
    ],
    "latest_value": [("A", 2026, 4, 0)],
    # Lead 2 converts on day 60. Lead 3's sale predates the lead and is excluded.
    "lead_cohorts": [
        (JANUARY, "Feria", 1, 0, 0, 0),
        (JANUARY, "Web", 1, 0, 1, 1),
        (FEBRUARY, "Web", 1, 0, 0, 0),
        (FEBRUARY, "Radio", 1, 0, 0, 0),
    ],
    "lead_journeys": [
        (1, date(2026, 1, 10), 2, date(2026, 1, 12), 0, None, None),
        (2, date(2026, 1, 31), 1, date(2026, 2, 2), 1, date(2026, 4, 1), 60),
        (3, FEBRUARY, 0, None, 1, date(2026, 1, 31), -1),
        (4, None, 0, None, 0, None, None),
        (5, date(2026, 2, 20), 0, None, 0, None, None),
    ],
    "lead_stage_history": [
        (1, 1, "CRM", _TENTH, _FOURTEENTH, 2),
        (1, 2, "Ventas", _FOURTEENTH, None, 1),
        (2, 1, "CRM", _TENTH, None, 1),
        (3, 1, "(deleted)", _TENTH, None, 1),
    ],
    "market_trends": [
        ("procedencia_cliente", "Feria", JANUARY, 1, 0.5, None),
        ("procedencia_cliente", "Web", JANUARY, 1, 0.5, None),
        ("procedencia_cliente", "Web", FEBRUARY, 1, 0.5, 0.5),
        ("procedencia_cliente", "Radio", FEBRUARY, 1, 0.5, 0),
    ],
    "month_order": [
        ("Enero", 3, 1),
        ("Marzo", 2, 3),
        ("Abril", 1, 4),
        ("Diciembre", 1, 12),
        ("Septiembre", 1, 13),
    ],
    "no_sales_backtest": [
        (26, 1, "none", 1, 0, 0, None),
        (2025, 1, "none", 1, 1, 0, 0),
        (2025, 12, "B4", 1, 0, 0, None),
        (2026, 1, "B4", 1, 1, 1, 1),
        (2026, 3, "none", 2, 2, 1, 0.5),
        (2026, 4, "B4", 1, 0, 0, None),
    ],
    "parse_percent": [("50%", 1, 50), ("1,5%", 1, 0), (None, 6, 0)],
    "potential_sum": [("A", 6), ("a", 0), ("C", 12)],
    "rejected_rows": [
        ("store_results", "bad_year", "B", "s/a"),
        ("rep_kpis", "bad_period", "A", "2026-3"),
        ("crm_leads", "not_approved", "Óvalo", "PENDIENTE"),
        ("field_visits", "store_not_in_funnel", "a", "a"),
        ("field_visits", "store_not_in_funnel", "C", "C"),
    ],
    "rep_alerts": [
        ("ambar", "B2", "A", "Ana", 25, "2026-03", 0.25, 0),
        ("rojas", "A3", "A", "Ana", 12.5, "2026-03", 0.25, 0),
    ],
    "rep_features": [("Ana", "A", 3, "2026-03", 0.25, 0, 25, 12.5)],
    "rep_goal_attainment": [
        ("Ana", "A", "demos", 2, 1, 4, 8, 50),
        ("Beto", "A", "demos", *_NO_ACTIVITY),
        *(
            ("Ana", "A", activity, *_NO_ACTIVITY)
            for activity in ("reus", "clientes_nuevos", "ventas")
        ),
        *(
            ("Beto", "A", activity, *_NO_ACTIVITY)
            for activity in ("reus", "clientes_nuevos", "ventas")
        ),
    ],
    "rep_kpi_bands": [("A", 2, 1, 1, 0, 0.25)],
    "rep_leaderboard": [
        ("2026-01", 1, "Ana", "A", 0.75, 0),
        ("2026-02", 1, "Beto", "A", 0.5, 0),
        ("2026-02", 2, "Ana", "A", 0.25, 0),
        ("2026-03", 1, "Ana", "A", 0, 0),
    ],
    # Store A's delays are 4, 20 and 2 days. Store B's year "26" is interpreted as 2026.
    "reporting_delays": [("A", 3, 1, 26 / 3, 20), ("B", 1, 0, 6, 6)],
    "reporting_gaps": [
        *(("A", 2025, month, 0, "skipped") for month in range(2, 12)),
        ("A", 2026, 2, 0, "skipped"),
        ("A", 2026, 3, 2, "repeated"),
    ],
    "sales_droughts": [
        ("A", 2025, 12, 2026, 1, 2, False),
        ("A", 2026, 4, 2026, 4, 1, True),
    ],
    "sales_reconciliation": [
        ("A", 8, 1, 2, 7),
        ("B", 1, 0, 0, 1),
        ("Ovalo", 0, 1, 0, 1),
    ],
    "sales_year_over_year": [("A", 2026, 1, 0, 2, 3, 5, -100)],
    "stage_durations": [
        ("CRM", False, 1, 1, 0, 4, 4),
        ("Ventas", True, 0, 0, 1, None, None),
        ("(deleted)", True, 0, 0, 1, None, None),
    ],
    "stage_pivot": [("A", 1, 0, 1), ("Óvalo", 1, 0, 0), ("Ovalo", 0, 0, 1)],
    "store_coverage": [
        ("A", 6, 5, 2, 2, 2, True, 2026, True),
        ("B", 2, 0, 0, 0, 0, False, 26, False),
        ("C", 0, 0, 0, 1, 0, False, None, False),
        ("a", 0, 0, 0, 1, 0, False, None, False),
        ("Ovalo", 0, 0, 1, 0, 0, True, None, False),
        ("Óvalo", 0, 0, 2, 0, 0, True, None, False),
    ],
    "store_features": [("A", 2026, 4, 1, 0, 1, 0, 1, 6, 100, 0)],
    "store_name_matches": [
        ("a", 1, "A", 0),
        ("C", 1, "A", 1),
        ("Ovalo", 1, None, None),
        ("Óvalo", 2, None, None),
    ],
    "store_name_variants": [
        ("A", "a", "A", 17),
        ("a", "a", "A", 1),
        ("Ovalo", "ovalo", "Óvalo", 1),
        ("Óvalo", "ovalo", "Óvalo", 2),
    ],
    "store_scorecard": [("A", 2, 2, 1, "red", 1, 100, 1)],
    "sustained_low": [("Ana", "A", True, 12.5)],
    "target_attainment": [
        ("A", 2025, 1, 2, 4, 2, 4, 50),
        ("A", 2025, 12, 0, 1, 2, 5, 40),
        ("A", 2026, 1, 0, 2, 0, 2, 0),
        ("A", 2026, 3, 6, 4, 6, 6, 100),
        ("A", 2026, 4, 0, 2, 6, 8, 75),
        ("B", 26, 1, 1, 0, 1, 0, None),
    ],
    "threshold_sensitivity": [
        ("estricto", "A2", 1, 1, 1, 0),
        ("estricto", "B4", 0, 0, 0, 1),
        *(("estricto", tipo, 1, 1, 0, 0) for tipo in ("A3", "A4", "B2")),
        *(("estricto", tipo, 0, 0, 0, 0) for tipo in ("A1", "A5", "B1", "B3", "B5")),
    ],
    "to_number": [
        ("0.75", 1, 0.75),
        ("0.25", 1, 0.25),
        ("85%", 1, 0),
        ("0.5", 1, 0.5),
        ("1", 1, 1),
    ],
    "to_year": [
        ("2025", 2, 2025),
        ("2026", 3, 2026),
        ("2026.0", 1, 2026),
        ("26", 1, 26),
        ("s/a", 1, None),
    ],
    "trailing_zero_streak": [("A", 2026, 4, 1)],
}

# Partial checks for long or wide results: (row filter, selected columns, expected rows).
EXPECTED_SUBSETS = {
    "alert_dedup": (
        "true",
        "tipo escenario",
        [(t, "estricto") for t in ("A2", "A3", "A4", "B2")],
    ),
    "approved_leads": ("true", "lead_id", [(1,), (2,), (3,), (4,)]),
    "cell_quality_profile": (
        "column_name = 'hectareas'",
        "*",
        [("crm_leads", "hectareas", 5, 2, 3, 4, 1, 3, 10)],
    ),
    "conversion_cube": (
        "perfil_cliente IS NULL AND interes_dron = '0'",
        "procedencia_cliente leads crm venta tasa_conv",
        [
            ("Feria", 1, 1, 0, 0),
            ("Web", 2, 1, 1, 100),
            ("0", 1, 0, 1, 0),
            (None, 4, 2, 2, 100),
        ],
    ),
    "latest_year": (
        "true",
        "mes ventas",
        [("Enero", 0), ("Marzo", 3), ("Marzo", 3), ("Abril", 0)],
    ),
    "market_by_store": (
        "variable = 'intencion_compra'",
        "tienda clave valor rango share network_share",
        [
            ("A", "No", 1, 1, 0.5, 1 / 3),
            ("A", "Sí", 1, 2, 0.5, 2 / 3),
            ("a", "Sí", 1, 1, 1, 2 / 3),
        ],
    ),
    "records_sink": (
        "deal_id = 1",
        "lead_id uso_dron cerrado",
        [(2, None, datetime(2026, 4, 1))],
    ),
    "results_rollup": (
        "month_number IS NULL",
        "anio stores ventas meta crm tiempo_venta",
        [(26, 1, 1, 0, 2, None), (2025, 1, 2, 5, 6, 10), (2026, 1, 6, 8, 11, 20)]
        + [(None, 2, 9, 13, 19, 17.5)],
    ),
    "top_k": (
        "variable = 'roi_meses'",
        "clave rango",
        [("12", 1), ("12.0", 2), ("6", 3)],
    ),
    "type_columns": (
        "visit_id > 2",
        "ventas_potenciales roi_meses",
        [(None, 6), (12, None)],
    ),
    "typed_leads": (
        "lead_id IN (1, 2, 4)",
        "hectareas bad_hectareas created_month",
        [(10, None, JANUARY), (None, "8 ha", JANUARY), (None, None, None)],
    ),
    "valid_period": ("ejecutivo = 'Beto'", "fecha", [("2026-02",)]),
    "valid_year": ("tienda = 'B'", "anio", [("26",)]),
    "value_counts": (
        "variable = 'intencion_compra'",
        "clave valor",
        [("No", 1), ("Sí", 2)],
    ),
}
