"""Run parameters of the shortlist jobs.

Business unit, scope, cost unit, standard lead time, criteria signs, split and
shortlist size are fields of one immutable config.  Two presets exist:

* ``BEST_FIRST`` (default): the highest score ranks first, ties keep every
  supplier whose mean rank is within ``k``, models are compared on held-out
  pairs and the winning model ranks the shortlist.
* ``AS_WRITTEN``: the legacy wiring -- lowest score ranks first, only exact
  ranks 1..k survive, R² is measured on all pairs and the forest's predictions
  always rank the shortlist.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

# The nine features, in model-vector order, with the sign each feature's
# within-item ascending rank carries in the composite score
# (+1: more is better, -1: less is better).
CRITERIA: tuple[tuple[str, int], ...] = (
    ("base_price", -1),
    ("receive_qty", +1),
    ("time_to_deliver", -1),
    ("item_sup_freq", +1),
    ("total_sup_freq", +1),
    ("cost_lac", +1),
    ("age_in_months", +1),
    ("qty_deviance", -1),
    ("recency", -1),
)
FEATURES: tuple[str, ...] = tuple(name for name, _ in CRITERIA)

# Model names in leaderboard tie order, and the different tie order used when
# choosing the model to save.
MODEL_NAMES: tuple[str, ...] = ("random_forest", "linear", "decision_tree", "gradient_boosting")
SAVE_TIE_ORDER: tuple[str, ...] = ("decision_tree", "gradient_boosting", "linear", "random_forest")

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


@dataclasses.dataclass(frozen=True)
class ShortlistConfig:
    unit_id: int = 144
    item_type_id: int = 1
    purchase_org_id: int = 11
    as_of: dt.datetime = DEFAULT_AS_OF
    cost_unit: int = 100_000          # cost is reported in lakhs
    standard_lead_days: int = 12
    k: int = 3
    best_first: bool = True           # highest score / prediction gets rank 1
    ties: str = "within"              # "within": rank <= k; "exact": rank in 1..k
    evaluate_on: str = "test"         # R² on "test" (held-out) or "all" pairs
    rank_with: str = "best"           # "best" model or "random_forest"
    rank_method: str = "window"       # "window" or "distributed" (items too big for one task)
    seed: int = 42
    test_share: tuple[int, int] = (1, 5)   # held out when h % 5 < 1
    training_partitions: int = 8      # layout of the training pairs, which the fitted trees depend on
    forest_trees: int = 100
    forest_depth: int = 8
    tree_depth: int = 10
    max_bins: int = 32
    tree_memory_mb: int | None = None  # split-statistics buffer per task; None sizes it from the heap
    boosting_rounds: int = 100
    boosting_depth: int = 3
    boosting_rate: float = 0.1

    def __post_init__(self) -> None:
        if self.ties not in ("within", "exact"):
            raise ValueError(f"ties must be 'within' or 'exact', got {self.ties!r}")
        if self.evaluate_on not in ("test", "all"):
            raise ValueError(f"evaluate_on must be 'test' or 'all', got {self.evaluate_on!r}")
        if self.rank_with not in ("best", "random_forest"):
            raise ValueError(f"rank_with must be 'best' or 'random_forest', got {self.rank_with!r}")
        if self.rank_method not in ("window", "distributed"):
            raise ValueError(f"rank_method must be 'window' or 'distributed', got {self.rank_method!r}")
        if self.k < 1:
            raise ValueError("k must be at least 1")

    def replace(self, **changes) -> "ShortlistConfig":
        return dataclasses.replace(self, **changes)


BEST_FIRST = ShortlistConfig()
AS_WRITTEN = ShortlistConfig(best_first=False, ties="exact", evaluate_on="all", rank_with="random_forest")
