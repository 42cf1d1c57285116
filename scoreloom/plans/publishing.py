"""Validate a snapshot and publish it under its own name and as 'latest'."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import SnapshotError
from scoreloom.operators import gates
from scoreloom.plans.snapshots import Snapshot
from scoreloom.runtime import commits, folders
from scoreloom.sinks import transfers
from scoreloom.sinks.replacing import is_finished, replace_in_place

LATEST = "latest"


def gate(snapshot: Snapshot) -> DataFrame:
    """Run all data quality checks on the snapshot's persisted fact table and return the results."""
    return gates.run_quality_checks(snapshot.read("fact_table"))


def publish(spark: SparkSession, warehouse_dir: str, target_dir: str) -> Snapshot:
    """Copy the warehouse's latest snapshot to the target, then sync 'latest' to match it.

    The snapshot must be sealed. File names and contents are preserved, and files already at the
    destination are not copied again. Each folder switches atomically via a commit marker, so the
    library's readers see one complete snapshot even if a run fails. Up-to-date folders are skipped.
    """
    snapshot = Snapshot.find(spark, warehouse_dir)
    seal = snapshot.require_sealed()
    dataset_prefixes = tuple(f"{dataset}/" for dataset in snapshot.datasets())
    sizes = {
        entry.path: entry.size
        for entry in transfers.list_recursive(spark, snapshot.folder)
        if entry.is_file
        and entry.path.startswith(dataset_prefixes)
        and is_finished(entry.path)
    }
    for name in (snapshot.id.folder_name, LATEST):
        folder = folders.join(target_dir, name)
        is_settled = commits.get_committed_write_ids(spark, folder) is None
        if not (is_settled and folders.exists(spark, folders.join(folder, seal))):
            copy_fn = partial(_copy_snapshot, snapshot, seal, sizes)
            replace_in_place(spark, folder, copy_fn, incoming=[*sizes, seal])
    return Snapshot(spark, target_dir, snapshot.id)


def _copy_snapshot(
    snapshot: Snapshot, seal: str, sizes: dict[str, int], folder: str
) -> None:
    spark = snapshot.spark
    existing_files = {
        (entry.path, entry.size) for entry in transfers.list_recursive(spark, folder)
    }
    missing_paths = [path for path, _ in sizes.items() - existing_files]
    transfers.copy_files(spark, missing_paths, snapshot.folder, folder)
    if snapshot.require_sealed() != seal:
        raise SnapshotError(f"{snapshot.folder} was rebuilt while it was being copied")
    folders.touch(spark, folders.join(folder, seal))
