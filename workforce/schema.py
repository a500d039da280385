"""Column lists, table schemas and the scoring form's value domain.

The scoring record has 21 fields. Fifteen are integers with inclusive bounds
and a default; six are text fields with a fixed option list whose first
option is the default. The same domain validates scoring requests, fills
untouched fields and checks new labelled batches before refitting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 21 scoring fields, in scoring-record order.
SCORING_FIELDS: tuple[str, ...] = (
    "Age", "BusinessTravel", "DailyRate", "Department", "DistanceFromHome",
    "EducationField", "EnvironmentSatisfaction", "JobInvolvement", "JobLevel",
    "JobRole", "JobSatisfaction", "MaritalStatus", "MonthlyIncome", "OverTime",
    "StockOptionLevel", "TotalWorkingYears", "TrainingTimesLastYear",
    "WorkLifeBalance", "YearsAtCompany", "YearsInCurrentRole",
    "YearsWithCurrManager",
)

# Inclusive form bounds and form defaults of the 15 integer fields, as
# (field, lowest, highest, default), in scoring-record order.
INTEGER_DOMAIN: tuple[tuple[str, int, int, int], ...] = (
    ("Age", 18, 60, 36),
    ("DailyRate", 102, 1499, 802),
    ("DistanceFromHome", 1, 29, 9),
    ("EnvironmentSatisfaction", 1, 4, 3),
    ("JobInvolvement", 1, 4, 3),
    ("JobLevel", 1, 5, 2),
    ("JobSatisfaction", 1, 4, 3),
    ("MonthlyIncome", 1009, 19999, 6502),
    ("StockOptionLevel", 0, 3, 0),
    ("TotalWorkingYears", 0, 40, 11),
    ("TrainingTimesLastYear", 0, 6, 3),
    ("WorkLifeBalance", 1, 4, 3),
    ("YearsAtCompany", 0, 40, 7),
    ("YearsInCurrentRole", 0, 18, 4),
    ("YearsWithCurrManager", 0, 17, 4),
)

# Option lists of the six text fields, in scoring-record order. The first
# option of each list is the form's default.
CATEGORY_DOMAIN: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("BusinessTravel", ("Travel_Rarely", "Travel_Frequently", "Non-Travel")),
    ("Department", ("Research & Development", "Sales", "Human Resources")),
    ("EducationField", ("Life Sciences", "Medical", "Marketing", "Technical Degree",
                        "Human Resources", "Other")),
    ("JobRole", ("Sales Executive", "Research Scientist", "Laboratory Technician",
                 "Manufacturing Director", "Healthcare Representative", "Manager",
                 "Sales Representative", "Research Director", "Human Resources")),
    ("MaritalStatus", ("Married", "Single", "Divorced")),
    ("OverTime", ("Yes", "No")),
)


@dataclass(frozen=True)
class ScoringForm:
    """The value domain of a scoring record.

    ``fields`` fixes the record order; ``bounds`` maps each integer field to
    its inclusive (lowest, highest); ``options`` maps each text field to its
    allowed values; ``defaults`` gives the value an untouched form field has.
    """

    fields: tuple[str, ...] = SCORING_FIELDS
    bounds: dict[str, tuple[int, int]] = field(
        default_factory=lambda: {f: (lo, hi) for f, lo, hi, _ in INTEGER_DOMAIN})
    options: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: dict(CATEGORY_DOMAIN))
    defaults: dict[str, object] = field(
        default_factory=lambda: {
            **{f: d for f, _, _, d in INTEGER_DOMAIN},
            **{f: opts[0] for f, opts in CATEGORY_DOMAIN},
        })

    @property
    def integer_fields(self) -> tuple[str, ...]:
        return tuple(f for f in self.fields if f in self.bounds)

    @property
    def text_fields(self) -> tuple[str, ...]:
        return tuple(f for f in self.fields if f in self.options)

    def spark_type(self, name: str) -> T.DataType:
        return T.IntegerType() if name in self.bounds else T.StringType()

    def record_schema(self) -> T.StructType:
        """Schema of a bare scoring record: the fields, all nullable."""
        return T.StructType([T.StructField(f, self.spark_type(f), True) for f in self.fields])


SCORING_FORM = ScoringForm()

HR_KEY = "EmployeeNumber"
LABEL_TEXT = "Attrition"

# Columns of the HR export in file order: key, scoring fields, Education, label.
HR_COLUMNS: tuple[str, ...] = (HR_KEY, *SCORING_FIELDS, "Education", LABEL_TEXT)

# Attendance columns that the HR file also carries; HR values win in joins.
ABSENCE_CONFLICT_COLUMNS: tuple[str, ...] = ("reported_age", "reported_education", "distance_to_work")

# Numeric HR fields: the 15 integer scoring fields and Education.
HR_NUMERIC_FIELDS: tuple[str, ...] = (*SCORING_FORM.integer_fields, "Education")


_SIMPLE_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
                 "string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(),
                 "boolean": T.BooleanType()}


def _struct(spec: str) -> T.StructType:
    """A schema from "name type, ..." with simple types; needs no session."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[kind], True))
    return T.StructType(fields)


HR_SCHEMA = T.StructType(
    [T.StructField(HR_KEY, T.LongType(), True)]
    + [T.StructField(f, SCORING_FORM.spark_type(f), True) for f in SCORING_FIELDS]
    + [T.StructField("Education", T.IntegerType(), True),
       T.StructField(LABEL_TEXT, T.StringType(), True)]
)

ABSENCE_SCHEMA = _struct(
    "employee_id bigint, reported_age int, reported_education int, distance_to_work int, "
    "reason_code int, workload_per_day double, absence_date date, absence_hours double, "
    "recorded_at timestamp"
)

SURVEY_SCHEMA = _struct(
    "response_id string, submitted_at timestamp, department string, team string, "
    "rating int, satisfied int, comment string"
)

SCORE_REQUEST_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType(), True),
     T.StructField("requested_at", T.TimestampType(), True),
     T.StructField(HR_KEY, T.LongType(), True)]
    + [T.StructField(f, SCORING_FORM.spark_type(f), True) for f in SCORING_FIELDS]
)

RETRAIN_SCHEMA = HR_SCHEMA

ABSENCE_REASON_SCHEMA = _struct("code int, reason string, category string")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "hr_employees": HR_SCHEMA,
    "absences": ABSENCE_SCHEMA,
    "survey_responses": SURVEY_SCHEMA,
    "score_requests": SCORE_REQUEST_SCHEMA,
    "retrain_batch": RETRAIN_SCHEMA,
    "absence_reasons": ABSENCE_REASON_SCHEMA,
}
