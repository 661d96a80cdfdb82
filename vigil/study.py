"""Study design: the parameters that define cohorts, signals and bins."""

from __future__ import annotations

from dataclasses import dataclass, field

# Chart item ids of the six vital signs used by the study, by signal name.
# Temperature (item 223761) is deliberately not a signal.
VITAL_SIGNS: dict[str, int] = {
    "HR": 220045,  # heart rate
    "RR": 220210,  # respiratory rate
    "SpO2": 220277,  # peripheral oxygen saturation
    "SBP": 220179,  # non-invasive systolic blood pressure
    "DBP": 220180,  # non-invasive diastolic blood pressure
    "MAP": 220181,  # non-invasive mean arterial pressure
}

# Procedure item id of a resuscitation event, the trigger of a case.
RESUSCITATION_ITEM = 225466

# Label values of the two arms.
CASE_LABEL = 1
CONTROL_LABEL = 0

# Bin aggregation rules.  "mean" and "min" are plain aggregates;
# "threshold_extreme" takes the maximum when every reading is at or above the
# threshold and the minimum otherwise.
MEAN = "mean"
MIN = "min"
THRESHOLD_EXTREME = "threshold_extreme"
AGGREGATES = (MEAN, MIN, THRESHOLD_EXTREME)


@dataclass(frozen=True)
class BinRule:
    """How one arm reduces the readings of one signal inside one bin."""

    aggregate: str
    threshold: float | None = None

    def validate(self, where: str) -> None:
        if self.aggregate not in AGGREGATES:
            raise ValueError(f"unknown aggregate {self.aggregate!r} for {where}")
        if self.aggregate == THRESHOLD_EXTREME and self.threshold is None:
            raise ValueError(f"threshold rule without a threshold for {where}")


def _case_rules() -> dict[str, BinRule]:
    # Cases keep the worst value of a bin: the low extreme for saturation and
    # pressures; for HR and RR the high extreme when the whole bin is at or
    # above the threshold (80 beats/min, 12 breaths/min), else the low one.
    return {
        "HR": BinRule(THRESHOLD_EXTREME, 80.0),
        "RR": BinRule(THRESHOLD_EXTREME, 12.0),
        "SpO2": BinRule(MIN),
        "SBP": BinRule(MIN),
        "DBP": BinRule(MIN),
        "MAP": BinRule(MIN),
    }


def _control_rules() -> dict[str, BinRule]:
    return {name: BinRule(MEAN) for name in VITAL_SIGNS}


def default_policy() -> dict[int, dict[str, BinRule]]:
    """Label-dependent bin rules: extremes for cases, means for controls."""
    return {CASE_LABEL: _case_rules(), CONTROL_LABEL: _control_rules()}


def single_policy(rule: BinRule = BinRule(MEAN)) -> dict[int, dict[str, BinRule]]:
    """The same rule for both arms, free of label-dependent aggregation."""
    return {label: {name: rule for name in VITAL_SIGNS} for label in (CASE_LABEL, CONTROL_LABEL)}


@dataclass(frozen=True)
class StudyDesign:
    """All parameters of a cohort study; the defaults are the arrest study.

    ``cutoff`` is the newest-bin cut applied after carrying values forward:
    bins ``0..cutoff`` are kept, so ``cutoff + 1`` rows per series.
    """

    trigger_item: int = RESUSCITATION_ITEM
    min_los_days: float = 1.0
    control_cap: int = 956
    control_seed: int = 42
    lookback_hours: int = 24
    n_bins: int = 24
    bin_hours: int = 1
    cutoff: int = 13
    signals: dict[str, int] = field(default_factory=lambda: dict(VITAL_SIGNS))
    policy: dict[int, dict[str, BinRule]] = field(default_factory=default_policy)

    def signal_names(self) -> list[str]:
        return list(self.signals)

    def validate_policy(self) -> None:
        """Fail early on an unknown arm, a missing signal rule or a bad rule."""
        for label, rules in self.policy.items():
            if label not in (CASE_LABEL, CONTROL_LABEL):
                raise ValueError(f"unknown arm label {label!r}")
            for name in self.signals:
                if name not in rules:
                    raise ValueError(f"no bin rule for signal {name!r} in arm {label}")
            for name, rule in rules.items():
                if name not in self.signals:
                    raise ValueError(f"bin rule for unknown signal {name!r} in arm {label}")
                rule.validate(f"signal {name!r} in arm {label}")


DEFAULT_STUDY = StudyDesign()
