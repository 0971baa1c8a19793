"""A small synthetic export that triggers all ten alert rules, mostly with boundary values."""

from pathlib import Path

RESULTS_CSV = """\
Tienda,Año,Mes,Ventas,Meta-Ventas,CRM,Reus,Prom. Tiempo Venta,Efectividad,Notas
Norte,2026,Marzo,0,3,0,1,,0%,extra
Norte,2026,Enero,2,3,6,4,21.5, 66.7 % ,
Norte,2026,Febrero,,3,5,2,,,
Sur,2025,Diciembre,0,2,4,1,,0%,
Sur,2026,Enero,0,2,7,3,,"12,5%",
Este,2026,Septiembre,0,2,2,1,,abc,
Este,2026,Octubre,1,2,3,2,30,50%,
Oeste,2026.0,Setiembre,4,4,9,5,12,100%,
Centro,2026,Enero,1,1,1,1,10,100%,
Selva,2026,Enero,1,1,1,1,10,100%,
Antigua,2025,Diciembre,0,1,0,0,,0%,
,2026,Enero,0,1,1,0,,,
Norte,,Abril,9,9,9,9,9,9%,
Norte,x,Mayo,9,9,9,9,9,9%,
"""

KPI_CSV = """\
Tienda,Ejecutivo comercial,Fecha,KPI
Norte,E1,2026-02,0.6
Norte,E1,2025-12,0.1
Norte,E1,2026-01,1.0
Norte,E2,2026-01,0.95
Norte,E2,2026-02,0.55
Sur,E3,2026-01,0.75
Sur,E3,2026-02,0.55
Sur,E4,2026-01,0.375
Sur,E4,2026-04,0.125
Este,E5,2026-01,0.1
Este,E5,2026,0.1
Este,E5,,0.1
Oeste,E6,2026-01,0.9
Oeste,E6,2026-02,85%
Oeste,E7,2026-01,0.4
Oeste,E7,2026-02,0.39
Antigua,E8,15/12/2025,0.2
Antigua,E8,15/01/2026,0.9
Norte,,2026-01,0.9
Norte,,2026-02,0.1
"""

_LEAD_COPIES = {
    "Norte,AUTORIZADO,CRM,10,Arroz": 5,
    "Norte,AUTORIZADO,Demostracion,,Maíz": 10,
    'Norte,PENDIENTE,Ventas,22,"Arroz,Maíz"': 3,
    "Sur,AUTORIZADO,CRM,3.5,Caña": 16,
    "Sur,AUTORIZADO,Demostracion,,Palta": 10,
    "Sur,AUTORIZADO,Ventas,,Uva": 1,
    "Este,AUTORIZADO,CRM,,Papa": 25,
    "Este,AUTORIZADO,Ventas,,": 1,
    "Oeste,AUTORIZADO,CRM,,N/A": 100,
    "Oeste,AUTORIZADO,Ventas,,Café": 13,
    "Centro,AUTORIZADO,Ventas,,Uva": 2,
    "Selva,AUTORIZADO,CRM,,Cacao": 20,
    "Selva,AUTORIZADO,Ventas,,": 1,
    "Antigua,AUTORIZADO,CRM,,": 5,
    "Antigua,AUTORIZADO,Demostracion,,": 1,
    "Lago,AUTORIZADO,Perdido,,": 2,
    "Rio,AUTORIZADO,,,": 1,
    "Monte,autorizado,CRM,,": 1,
    ",AUTORIZADO,CRM,99,": 1,
}
LEADS_CSV = "Tienda,Aprobación,Estado,Hectareas,Datos de cultivo\n" + "".join(
    f"{record}\n" * copies for record, copies in _LEAD_COPIES.items()
)

VISITS_CSV = """\
Tienda,Ventas Potenciales
Norte,7
Norte,5
Sur,11.5
Oeste,20
Centro,12.7
Selva,
Isla,50
"""

DEALS_CSV = """\
Uso,Segmento
Propio,Directa
Propio,Subdealer
Servicio,
"""

FILES = {
    "Resultados.csv": RESULTS_CSV,
    "KPI_Equipo_comercial.csv": KPI_CSV,
    "CRM.csv": LEADS_CSV,
    "Visitas_y_demostraciones.csv": VISITS_CSV,
    "Ventas.csv": DEALS_CSV,
}

# The expected results below were calculated by hand.
FUNNEL = [
    ("Antigua", 5, 1, 0, 0.0),
    ("Centro", 0, 0, 2, 12.7),
    ("Este", 25, 0, 1, 0.0),
    ("Lago", 0, 0, 0, 0.0),
    ("Norte", 5, 10, 0, 12.0),
    ("Oeste", 100, 0, 13, 20.0),
    ("Selva", 20, 0, 1, 0.0),
    ("Sur", 16, 10, 1, 11.5),
]

ALERTS_IN_DISPLAY_ORDER = {
    "rojas": [
        ("A1", "Norte", None, 0.0),
        ("A2", "Norte", None, 2.0),
        ("A4", "Norte", None, 0.0),
        ("A5", "Norte", "E1", 40.0),
        ("A3", "Sur", "E4", 25.0),
        ("A5", "Oeste", "E6", 90.0),
        ("A5", "Antigua", "E8", 70.0),
    ],
    "ambar": [
        ("B4", "0", None, 1.0),
        ("B1", "Centro", None, 12.7),
        ("B4", "Este", None, 1.0),
        ("B1", "Norte", None, 12.0),
        ("B5", "Norte", None, 0.0),
        ("B3", "Selva", None, 5.0),
        ("B4", "Sur", None, 1.0),
        ("B3", "Sur", None, 6.2),
        ("B2", "Norte", "E2", 39.99999999999999),
        ("B2", "Sur", "E4", 25.0),
    ],
}

MARKET = {
    "cultivos": {
        "Papa": 25,
        "Cacao": 20,
        "Caña": 16,
        "Café": 13,
        "Maíz": 10,
        "Palta": 10,
        "Arroz": 5,
        "Arroz,Maíz": 3,
    },
    "hectareas_promedio": {"Norte": 14.0, "Sur": 4.0},
    "uso_dron": {"Propio": 2, "Servicio": 1},
    "segmento_venta": {"Directa": 1, "Subdealer": 1},
}


def write_exports(
    output_dir: Path, encoding: str = "utf-8", newline: str = "\n"
) -> Path:
    output_dir.mkdir(exist_ok=True)
    for name, content in FILES.items():
        (output_dir / name).write_text(content, encoding=encoding, newline=newline)
    return output_dir
