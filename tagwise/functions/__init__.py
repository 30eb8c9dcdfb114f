"""Column-level building blocks (``Column -> Column``), all JVM-side expressions."""

from tagwise.functions.labels import (
    closure_status,
    correlation_strength,
    creation_year,
    log_score,
    primary_tag,
    restore_score,
    round_half_away,
    round_mean_half_away,
    round_metric,
    score_band,
    score_bucket,
)
from tagwise.functions.text import ascii_safe, compose_text, strip_html, text_length
from tagwise.functions.hashing import unit_hash

__all__ = [
    "ascii_safe",
    "closure_status",
    "compose_text",
    "correlation_strength",
    "creation_year",
    "log_score",
    "primary_tag",
    "restore_score",
    "round_half_away",
    "round_mean_half_away",
    "round_metric",
    "score_band",
    "score_bucket",
    "strip_html",
    "text_length",
    "unit_hash",
]
