"""Workforce analytics on Spark: staging, cleaning and joining HR, attendance
and survey data; exploring what goes with leaving; and training, evaluating,
refitting and serving a random forest of each person's risk of leaving, over
whole tables or streams."""

__version__ = "0.1.0"
