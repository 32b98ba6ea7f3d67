"""Shared model utilities: supported transport modes, the training period and speed features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.steps import has_speed, speed_kmh, step_km, step_seconds
from trailmill.functions.times import start_year
from trailmill.session import shuffle_partitions

COMMON_MODES = ("walk", "bike", "bus", "car", "taxi", "subway", "train")
FIRST_TEST_YEAR = 2010

# Band 0 is stationary (below 2 km/h). Above that, band boundaries grow by a factor of 1.3.
N_SPEED_BANDS = 20
_STATIONARY_KMH = 2.0
_BAND_RATIO = 1.3

_TRAINING_ROWS_PER_TASK = 5_000


def has_common_mode() -> Column:
    return F.col("transportation_mode").isin(*COMMON_MODES)


def mode_index() -> Column:
    """Return the zero-based index of a row's mode in ``COMMON_MODES``."""
    return F.array_position(F.lit(list(COMMON_MODES)), F.col("transportation_mode")) - 1


def mode_name(index: Column) -> Column:
    """Map a ``mode_index`` value back to its name, or null if it is out of range."""
    return F.get(F.lit(list(COMMON_MODES)), index.cast("int"))


def is_training_period() -> Column:
    return start_year() < FIRST_TEST_YEAR


def speed_band() -> Column:
    """Return a step's speed band, or null if its speed is undefined."""
    # The log of zero speed is null, which F.greatest skips, giving band 0.
    band = (
        F.floor(
            F.log(_BAND_RATIO, speed_kmh(step_km(), step_seconds()) / _STATIONARY_KMH)
        )
        + 1
    )
    return F.when(
        has_speed(), F.least(F.greatest(band, F.lit(0)), F.lit(N_SPEED_BANDS - 1))
    )


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Partition and sort rows by key alone, so that training is reproducible."""
    max_partitions = shuffle_partitions(df.sparkSession)
    n_partitions = min(df.count() // _TRAINING_ROWS_PER_TASK + 2, max_partitions)
    return df.repartition(n_partitions, key).sortWithinPartitions(key)
