"""Column names and roles of the station data."""

from dataclasses import dataclass

# The 41 fields of a line in a station export, in file order.
FIELDS = tuple("""
    stn obs_date ddvec fhvec fg fhx fhxh fhn fhnh fxx fxxh tg tn tnh tx txh t10n t10nh sq sp q dr
    rh rhx rhxh pg px pxh pn pnh vvn vvnh vvx vvxh ng ug ux uxh un unh ev24
    """.split())

# The daily measures used for forecasting: wind direction, vector and mean wind speed, temperature,
# sunshine time and percent, radiation, pressure, cloud cover, humidity, evaporation, precipitation.
MEASURES = (
    "ddvec",
    "fhvec",
    "fg",
    "tg",
    "sq",
    "sp",
    "q",
    "pg",
    "ng",
    "ug",
    "ev24",
    "rh",
)

KEYS = ("stn", "obs_date")
TARGET = "rh"

# Minimum precipitation for a day to be labeled wet.
WET_THRESHOLD = 0.1

LAG_PREFIX = "lag_"


def lagged(column: str) -> str:
    """Return the name of the lag column that holds the previous row's value of `column`."""
    return LAG_PREFIX + column


FEATURES = tuple(map(lagged, MEASURES))


@dataclass(frozen=True)
class Panel:
    """Column roles for panel data, with one time series per entity.

    `row_id` is unique and breaks ties between rows with the same entity and time. `target` is the
    measure to forecast; it is a non-negative quantity, so negative values are treated as missing.
    """

    entity: str
    time: str
    row_id: str
    measures: tuple[str, ...]
    target: str

    def __post_init__(self) -> None:
        if self.target not in self.measures:
            raise ValueError(f"the target {self.target!r} must be one of the measures")

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(map(lagged, self.measures))

    @property
    def forecast_columns(self) -> tuple[str, ...]:
        """Columns of the forecast table, in which the target is the only same-day measure."""
        return (
            self.row_id,
            self.time,
            self.entity,
            lagged(self.time),
            *self.features,
            self.target,
        )


STATIONS = Panel(
    entity="stn", time="obs_date", row_id="obs_id", measures=MEASURES, target=TARGET
)
