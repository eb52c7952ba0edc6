"""Jobs that merge ``txn_feed`` and ``label_updates`` into ``card_txns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.columns import COMPONENTS
from txnrisk.operators import history, updates
from txnrisk.plans.inputs import output_folder, transactions
from txnrisk.sources.tables import read_table
from txnrisk.sources.versions import VersionedOutput
from txnrisk.sources.workspace import materialize


def merge_feed_into_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new payments and corrections into the table in ``output_dir``.

    The table is initialized from ``card_txns``. The merge is atomic for readers.
    """
    output = VersionedOutput(spark, output_folder(spark, output_dir, "merged"))
    latest_version = output.latest()
    target_df = (
        latest_version.read("transactions")
        if latest_version
        else transactions(spark, data_dir)
    )
    merged_df = updates.merge_feed(target_df, read_table(spark, data_dir, "txn_feed"))
    return output.replace("transactions", merged_df).drop(*updates.MESSAGE_ORDER)


def apply_label_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table with late label updates applied, and return the label changes.

    Previous labels are stored in a separate table so that they can't leak into model features.
    """
    transactions_df = transactions(spark, data_dir)
    label_updates_df = materialize(
        updates.latest_verdicts(read_table(spark, data_dir, "label_updates"))
    )
    with VersionedOutput(
        spark, output_folder(spark, output_dir, "relabelled")
    ).publish() as version:
        version.write(
            "transactions", updates.apply_verdicts(transactions_df, label_updates_df)
        )
        version.write(
            "changes", updates.label_changes(transactions_df, label_updates_df)
        )
    return version.read("changes")


def payment_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each payment and its label with a validity interval (SCD Type 2).

    Use ``history.get_snapshot_as_of`` on the stored ``history`` table for a point-in-time snapshot.
    """
    history_df = history.build_payment_history(
        transactions(spark, data_dir),
        read_table(spark, data_dir, "txn_feed"),
        read_table(spark, data_dir, "label_updates"),
    )
    output = VersionedOutput(spark, output_folder(spark, output_dir, "audit_trail"))
    return output.replace("history", history_df).drop("time", *COMPONENTS)


def verdict_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label latency in days, to determine how long to wait before training on a payment."""
    feed_df = read_table(spark, data_dir, "txn_feed")
    return updates.verdict_delays(feed_df, read_table(spark, data_dir, "label_updates"))
