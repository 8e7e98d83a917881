"""Queries that report the progress of previous sweep runs."""

from pyspark.sql import DataFrame, SparkSession

from lexiloupe.operators import run_status
from lexiloupe.plans.upserts import StatusTable
from lexiloupe.sources.dataset import Dataset
from lexiloupe.sources.scratch import new_scratch_location


def completed_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the configurations marked complete in each sweep's status file, with their outputs."""
    return run_status.completed_entries(Dataset(spark, sf_dir).table("sweep_runs"))


def pending_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standard configurations that each sweep still has to compute on restart."""
    return run_status.pending_entries(Dataset(spark, sf_dir).table("sweep_runs"))


def sweep_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the progress of each sweep."""
    return run_status.summarize_progress(Dataset(spark, sf_dir).table("sweep_runs"))


def stage_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each configuration's persisted stages and the stage it would resume from."""
    return run_status.stored_steps(Dataset(spark, sf_dir).table("stage_files"))


def manifest_output_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the configurations whose status is inconsistent with their final output file."""
    data = Dataset(spark, sf_dir)
    return run_status.audit_outputs(data.table("sweep_runs"), data.table("stage_files"))


def manifest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the completion events into the sweep status table and return its entries."""
    data = Dataset(spark, sf_dir)
    table = StatusTable(spark, new_scratch_location(spark))
    table.create(data.location("sweep_runs"))
    table.merge(data.location("config_completions"))
    return table.entries()
