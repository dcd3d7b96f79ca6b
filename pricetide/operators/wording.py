"""Report text templates. Pass a custom `ReportTemplates` to change the language or tone."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportTemplates:
    """Message templates whose `{fields}` are filled in for each day."""

    no_data: str = "{day} de {month}: faltan datos para medir la canasta."
    no_change: str = "sin productos comparables"
    month_to_date: str = "Canasta de {month}, acumulado hasta el día {day}: {change}."
    month_end: str = "Canasta de {month}, cierre del mes: {change}."
    period: str = "Canasta del {start} al {end}: {change}."
    no_period_data: str = "Del {start} al {end}: faltan datos para medir la canasta."

    risers: str = "Encabezan la tabla de {month}:{movers}"
    fallers: str = "Cierran la tabla de {month}:{movers}"
    no_risers: str = "Por ahora ningún producto subió en {month}."
    no_fallers: str = "Por ahora ningún producto bajó en {month}."

    greeting: str = "Buen día. Este es el resumen de precios del {day} de {month}."
    new_month: str = "Empieza {month}: los precios de hoy son la nueva base."
    week_over_week: str = (
        "Semana {week} contra la {prior_week}: la canasta {direction} {change}."
    )
    weekly_change: str = (
        "De lunes a domingo de la semana {week}, la canasta varió {change}."
    )
    rose: str = "subió"
    fell: str = "bajó"

    digest: str = (
        "<h1>Precios al {day} de {month}</h1>\n<p>{headline}</p>\n{lists}<p>{feed}</p>"
    )
    digest_lists: str = (
        "<h2>Arriba en la tabla</h2>\n<pre>{risers}</pre>\n"
        "<h2>Abajo en la tabla</h2>\n<pre>{fallers}</pre>\n"
        "<h2>Sin precio ({n_unavailable})</h2>\n<p>{unavailable}</p>\n"
    )
    feed_pending: str = "Publicación del día: pendiente."
    feed_sent: str = "Publicación del día: enviada."


SPANISH_TEMPLATES = ReportTemplates()
