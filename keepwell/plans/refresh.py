"""Jobs that incrementally merge loaded deliveries into the current tables, updating only affected subscribers.

Each table is initialized from the raw export once per build. After that it applies only the upstream versions it
has not yet processed, so any job here can be stopped and rerun without counting a file twice::

    delivered labels   -> labels ----------------------+
    delivered members  -> members ---------------------+-> features -> scores
    delivered payments -> ledger -> payment features --+
    delivered usage    -> usage features --------------+
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.errors import KeepwellError
from keepwell.functions.dates import as_date_int
from keepwell.models.node_table import ModelRegistry
from keepwell.models.scoring import score
from keepwell.models.trees import Ensemble
from keepwell.operators.deliveries import ARRIVAL_ORDER
from keepwell.operators.features import check_row_count, join_feature_groups
from keepwell.operators.frames import fill_numeric, filter_to_users, union_all
from keepwell.operators.members import build_member_features
from keepwell.operators.payments import clean_transactions
from keepwell.operators.sampling import IN_SAMPLE
from keepwell.operators.usage import merge_usage_partials, usage_features
from keepwell.plans.ingest import distribute_lines, load_deliveries
from keepwell.plans.ledger import PaymentBook
from keepwell.plans.scoring import export_scores
from keepwell.runtime import run_concurrently, materialize
from keepwell.schemas import KEY, LABEL, PROBABILITY
from keepwell.settings import FeatureDates, parse_utc_timestamp
from keepwell.sources.raw import RawTables
from keepwell.sources.tables import ABSENT
from keepwell.sources.workspace import Workspace


class Refresher:
    """Keeps a workspace's ``current`` tables in sync with its ``delivered`` tables."""

    def __init__(
        self, raw: RawTables, workspace: Workspace, dates: FeatureDates = FeatureDates()
    ):
        self.raw = raw
        self.dates = dates
        self.spark = workspace.spark
        self.delivered = workspace.delivered
        self.current = workspace.current
        self.book = PaymentBook(
            self.current.ledger, self.current.payment_features, dates.cutoff
        )

    def merge_labels(self) -> None:
        """Upsert delivered labels, keeping the latest by arrival. Labels other than 0 or 1 are quarantined."""
        labels = self.current.labels
        source = self.delivered.rows["train_labels"]
        self._start_labels()
        self.delivered.refused_labels.follow(
            source,
            lambda batch: batch.filter(~_is_valid_label()).withColumn(
                "reason", F.lit("bad_label")
            ),
        )
        labels.follow(
            source,
            lambda batch: labels.latest_with(
                self._unexported(batch).filter(_is_valid_label()), ARRIVAL_ORDER
            ),
        )

    def merge_members(self) -> None:
        """Upsert delivered member records; the latest by arrival replaces the entire stored row."""
        members = self.current.members
        source = self.delivered.rows["members"]
        self._start_members()
        members.follow(
            source,
            lambda batch: members.latest_with(self._unexported(batch), ARRIVAL_ORDER),
        )

    def merge_payments(self) -> None:
        """Upsert valid delivered payments by subscriber and day, and update those subscribers' features."""
        payment_book = self.book
        source = self.delivered.rows["payments"]
        self._start_payments()
        payment_book.ledger.follow(
            source,
            lambda batch: payment_book.changes(self._unexported(batch), ARRIVAL_ORDER),
        )
        payment_book.catch_up()

    def merge_usage(self) -> None:
        """Add delivered usage to the stored totals without rescanning the historical log."""
        totals = self.current.usage_features
        self._start_usage()

        def merge_with_stored_totals(batch: DataFrame) -> DataFrame:
            batch_features = usage_features(self._unexported(batch), self.dates)
            return merge_usage_partials(
                batch_features, filter_to_users(totals.read(), batch_features)
            )

        totals.follow(self.delivered.rows["user_logs"], merge_with_stored_totals)

    def start_features(self) -> None:
        """Initialize the feature table and its upstream tables from the raw export, if not already initialized."""
        if self.current.features.version == ABSENT:
            initializers = [
                self._start_labels,
                self._start_members,
                self._start_payments,
                self._start_usage,
            ]
            run_concurrently(self.spark, initializers)
            self.current.features.start_from(self._feature_rows())

    def refresh_features(self) -> None:
        """Merge all four delivery types, then rebuild the feature rows of the affected subscribers.

        Nothing is committed unless the resulting table has exactly one row per label.
        """
        features = self.current.features
        self.start_features()
        if IN_SAMPLE in features.schema.names:
            raise KeepwellError(
                "Features that were built with a usage sample cannot be refreshed; build them whole"
            )
        distribute_lines(self.delivered)
        run_concurrently(
            self.spark,
            [
                self.merge_labels,
                self.merge_members,
                self.merge_payments,
                self.merge_usage,
            ],
        )

        sources = self.delivered.rows.values()
        current_version = features.version
        target_version = self.delivered.lines.version
        if current_version < target_version:
            delivered_keys = union_all(
                self._unexported(table.read(after=current_version)).select(KEY)
                for table in sources
            )
            affected_keys = materialize(delivered_keys.distinct())
            updated_rows = materialize(self._feature_rows(affected_keys))
            unaffected_keys = (
                features.read().select(KEY).join(affected_keys, KEY, "left_anti")
            )
            check_row_count(
                self.current.labels.read(),
                unaffected_keys.unionByName(updated_rows.select(KEY)),
            )
            features.commit(updated_rows, target_version)

    def refresh_scores(self, model: Ensemble) -> None:
        """Refresh the features and rescore the rebuilt rows, recording the ``model_id`` on each.

        Rescored rows keep their previous score in ``old_probability``.
        """
        features = self.current.features
        scores = self.current.scores

        def score_with_model_id(feature_rows: DataFrame) -> DataFrame:
            return score(feature_rows, model).withColumn(
                "model_id", F.lit(model.model_id).cast("bigint")
            )

        self.start_features()
        if scores.version == ABSENT:
            scores.commit(score_with_model_id(features.read()), features.version)
        self.refresh_features()

        def rescore(changed_rows: DataFrame) -> DataFrame:
            previous_scores = filter_to_users(scores.read(), changed_rows).select(
                KEY, F.col(PROBABILITY).alias("old_probability")
            )
            return score_with_model_id(changed_rows).join(previous_scores, KEY, "left")

        scores.follow(features, rescore)

    def _unexported(self, delivered: DataFrame) -> DataFrame:
        """Return the delivered rows that are not already included in the raw export."""
        exported_at = self.raw.layout.exported_at
        return (
            delivered.filter(
                F.col("arrived_at") > F.lit(parse_utc_timestamp(exported_at))
            )
            if exported_at
            else delivered
        )

    def _start_labels(self) -> None:
        if self.current.labels.version == ABSENT:
            self.current.labels.start_from(self.raw.read("train_labels"))

    def _start_members(self) -> None:
        if self.current.members.version == ABSENT:
            members = self.raw.read("members")
            date_col = "registration_init_time"
            self.current.members.start_from(
                members.withColumn(date_col, as_date_int(members, date_col))
            )

    def _start_payments(self) -> None:
        if self.book.ledger.version == ABSENT:
            self.book.ledger.start_from(
                clean_transactions(self.raw.read("payments")).drop("src_seq")
            )
        self.book.catch_up()

    def _start_usage(self) -> None:
        if self.current.usage_features.version == ABSENT:
            self.current.usage_features.start_from(
                usage_features(self.raw.read("user_logs"), self.dates)
            )

    def _feature_rows(self, subscribers: DataFrame | None = None) -> DataFrame:
        """Build feature rows from the current tables for ``subscribers`` (default: all labeled subscribers)."""
        current = self.current
        sources = (
            current.labels,
            current.members,
            current.payment_features,
            current.usage_features,
        )
        tables = [source.read() for source in sources]
        if subscribers is not None:
            tables = [filter_to_users(table, subscribers) for table in tables]
        labels, members, payments, usage = (
            table.drop(*ARRIVAL_ORDER) for table in tables
        )
        return fill_numeric(
            join_feature_groups(
                labels,
                build_member_features(members, self.dates.cutoff),
                payments,
                usage,
            )
        )


def refresh_score_publish(
    raw: RawTables,
    workspace: Workspace,
    registry: ModelRegistry,
    dates: FeatureDates = FeatureDates(),
) -> None:
    """Apply new deliveries to the feature table, score all subscribers, and publish the features and scores."""
    load_deliveries(raw.read("raw_files"), workspace)
    Refresher(raw, workspace, dates).refresh_features()
    export_scores(workspace, registry)
    workspace.publish_features()


def _is_valid_label() -> Column:
    return F.coalesce(F.col(LABEL).isin(0, 1), F.lit(False))
