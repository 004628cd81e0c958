"""Data quality reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lidwise.plans.quality import schedule, screening, sensors, sketches, water
from lidwise.sources.tables import Trial


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, no-signal codes, range, mean and stddev per chamber and channel."""
    return sensors.channel_profile(Trial(spark, data_dir).measurements)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs in which a sensor repeatedly reported exactly the same value."""
    return sensors.stuck_sensors(Trial(spark, data_dir).measurements)


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CH4 values that are outliers relative to their rolling median."""
    return sensors.spike_readings(Trial(spark, data_dir).measurements)


def water_vapour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each analyser's two water vapour channels by month."""
    trial = Trial(spark, data_dir)
    return sensors.water_vapour_agreement(trial.measurements, trial.chambers)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order readings, to help decide when sessions are final."""
    return sensors.summarize_late_arrivals(Trial(spark, data_dir).table("readings"))


def approx_gas_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate concentration percentiles by chamber and lid state, to set plausible ranges."""
    return sketches.estimate_gas_quantiles(Trial(spark, data_dir).measurements)


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct chambers and chamber-minutes with valid CH4 by day, month and overall."""
    return sketches.estimate_coverage(Trial(spark, data_dir).measurements)


def closure_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each closure is valid for flux calculation, with the reason for any failure."""
    return screening.flag_closure_quality(Trial(spark, data_dir).closures)


def closure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logging gaps within closures, including gaps that merge two closures into one."""
    return screening.find_logging_gaps(Trial(spark, data_dir).closures)


def chamber_duty_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure count and total closed time per chamber and day."""
    return screening.compute_daily_duty_cycle(Trial(spark, data_dir).closures.periods())


def analyser_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping closures from chambers that share an analyser."""
    trial = Trial(spark, data_dir)
    return screening.analyser_conflicts(trial.closures.periods(), trial.chambers)


def missed_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement rounds of its analyser that each chamber missed, with the cause."""
    trial = Trial(spark, data_dir)
    return schedule.find_missed_closures(trial.closures, trial.chambers)


def disturbed_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closures measured during or just after field work, which can release gas bubbles."""
    trial = Trial(spark, data_dir)
    periods = trial.closures.periods()
    return screening.disturbed_closures(
        periods, trial.chambers, trial.table("field_log")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to five unreviewed closures per chamber for manual labelling."""
    trial = Trial(spark, data_dir)
    return screening.sample_unreviewed_closures(
        trial.closures, trial.table("closure_reviews")
    )


def water_regime_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each plot's soil probe data matches its reported water treatment."""
    trial = Trial(spark, data_dir)
    return water.audit_water_regimes(trial.table("soil_probes"), trial.plots)
