"""Column expressions: JVM-side building blocks shared by operators and jobs."""

from workforce.functions.bands import age_band, income_band, tenure_band
from workforce.functions.labels import decode_prediction, encode_label, is_leaver, leaver_label
from workforce.functions.numeric import present, safe_ratio, sum_present
from workforce.functions.scores import rule_score
from workforce.functions.text import loose_key

__all__ = [
    "age_band",
    "decode_prediction",
    "encode_label",
    "income_band",
    "is_leaver",
    "leaver_label",
    "loose_key",
    "present",
    "rule_score",
    "safe_ratio",
    "sum_present",
    "tenure_band",
]
