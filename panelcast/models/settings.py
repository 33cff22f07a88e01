"""Model configuration: target discretization and hyperparameters for the three model kinds."""

from dataclasses import dataclass
from itertools import pairwise

from panelcast.schema import WET_THRESHOLD

KINDS = ("tree", "forest", "boosted")


@dataclass(frozen=True)
class QuantileClasses:
    """Classes of roughly equal size, with boundaries at quantiles of the training target.

    Boundaries are deduplicated and each class includes its lower bound. So when a third of the days
    are dry, the first tercile is 0, class 0 is empty, and dry days share class 1 with light rain.
    """

    num_classes: int

    def __post_init__(self) -> None:
        if self.num_classes < 2:
            raise ValueError(f"at least 2 classes are needed, not {self.num_classes}")


@dataclass(frozen=True)
class FixedClasses:
    """Classes with fixed boundaries. A value's class is the number of `cuts` at or below it."""

    cuts: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.cuts or any(low >= high for low, high in pairwise(self.cuts)):
            raise ValueError(f"one or more rising cuts are needed, not {self.cuts}")

    @property
    def num_classes(self) -> int:
        return len(self.cuts) + 1


Classes = QuantileClasses | FixedClasses

TERCILES = QuantileClasses(3)
HALVES = QuantileClasses(2)
WET_DRY = FixedClasses((WET_THRESHOLD,))


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. `num_trees` is the forest size or number of boosting iterations."""

    kind: str
    impurity: str = "gini"
    max_depth: int = 5
    max_bins: int = 32
    min_info_gain: float = 0.0
    min_child_rows: int = 1
    num_trees: int = 1
    sample_rate: float = 1.0
    step_size: float = 0.1

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"the model kind must be one of {KINDS}, not {self.kind!r}"
            )

    def check_class_count(self, num_classes: int) -> None:
        if self.kind == "boosted" and num_classes != 2:
            raise ValueError(
                f"boosted trees separate exactly 2 classes, not {num_classes}"
            )


TREE = ModelSettings("tree", min_child_rows=50)
FOREST = ModelSettings("forest", num_trees=20, sample_rate=0.75)
BOOSTED = ModelSettings("boosted", num_trees=20, sample_rate=0.75)

DEFAULT_SETTINGS = {settings.kind: settings for settings in (TREE, FOREST, BOOSTED)}
DEFAULT_CLASSES = {"tree": TERCILES, "forest": TERCILES, "boosted": HALVES}
