"""vigil: cohort and time-series feature engineering on Spark DataFrames.

The package turns irregular clinical event tables into labelled, regular
hourly feature tables and model-ready sequences.  Every step is an ordinary
DataFrame function whose keys, signals and windows are parameters; the
defaults (``vigil.study.DEFAULT_STUDY``) reproduce the in-hospital cardiac
arrest study: case stays anchored at a resuscitation event, control stays
anchored at discharge, six vital signs reduced to hourly bins over the
24 hours before the anchor.
"""

from vigil.study import DEFAULT_STUDY, StudyDesign

__all__ = ["DEFAULT_STUDY", "StudyDesign"]
