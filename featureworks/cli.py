"""Run a job from the command line. Every job writes its tables to the warehouse given by ``--output``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from featureworks.models.comparison import compare_classifiers, standard_classifiers
from featureworks.models.trees import BOOSTING_SIZE, FOREST_SIZE, EnsembleSize
from featureworks.operators.pii import PiiScanner
from featureworks.operators.temporal_split import SplitPeriods
from featureworks.plans import SUBJECTS
from featureworks.plans.cards.features import read_features, refresh_features
from featureworks.plans.cards.model import score_transactions, train_model
from featureworks.plans.cards.tables import PERFORMANCE_REPORT, TRANSACTION_SCHEMA
from featureworks.plans.cards.updates import apply_delivery
from featureworks.plans.cards.workflow import STAGES, CardFraudRun
from featureworks.plans.churn.model import predict_churn, score_subscribers
from featureworks.plans.churn.views import (
    TRAINING_VIEW,
    profile_subscriptions,
    publish_catalog_views,
    publish_views,
)
from featureworks.plans.cover import model as cover
from featureworks.plans.cover.cells import load_cells
from featureworks.plans.passengers import features as passengers
from featureworks.plans.passengers.submission import train_survival, write_submission
from featureworks.plans.payments.detection import detect_rare_fraud, score_payments
from featureworks.plans.posts.load import load_posts
from featureworks.plans.retail import enrichment
from featureworks.plans.retail.model import detect_fraud_boosted, score_orders
from featureworks.plans.retail.tables import NEW_TRANSACTIONS, ORDER_DETAILS, ORDERS
from featureworks.plans.retail.workflow import RetailFraudPipeline
from featureworks.plans.spend.customers import (
    load_customers,
    predict_spend,
    score_customers,
)
from featureworks.session import build_session
from featureworks.sources.delimited import read_csv
from featureworks.sources.scratch import materialize
from featureworks.sources.warehouse import Warehouse
from featureworks.streaming import cards as card_streams
from featureworks.streaming.orders import start_order_scoring, locate_arriving_orders
from featureworks.streaming.posts import flag_arriving_posts
from featureworks.streaming.runner import Arrivals

STREAMS = {
    "card-ingest": card_streams.ingest_transactions,
    "daily-fraud": card_streams.track_daily_fraud,
    "card-spend": card_streams.track_card_spend,
    "terminal-risk": card_streams.track_terminal_risk,
    "pii-scan": flag_arriving_posts,
}
CHOICES = {"stop_after": STAGES, "job": list(STREAMS), "subject": SUBJECTS}


def card_fraud(
    warehouse: Warehouse,
    *,
    files: str,
    training_start: date,
    score_after: date,
    stop_after: str = STAGES[-1],
    forest: EnsembleSize = FOREST_SIZE,
) -> DataFrame | None:
    """Load transaction CSV files, build features, train and score. An interrupted run resumes where it stopped."""
    pipeline = CardFraudRun(warehouse, files, training_start, score_after, forest)
    print(f"stages run: {', '.join(pipeline.run(stop_after)) or 'none'}")
    return pipeline.row_counts() if stop_after == STAGES[-1] else None


def card_refresh(warehouse: Warehouse, *, files: str, delivery_id: str) -> DataFrame:
    """Ingest a batch of transaction CSV files and recompute the affected features."""
    refresh_features(
        warehouse,
        materialize(read_csv(warehouse.spark, files, TRANSACTION_SCHEMA)),
        delivery_id,
    )
    return read_features(warehouse)


def card_train(
    warehouse: Warehouse, *, training_start: date, forest: EnsembleSize = FOREST_SIZE
) -> DataFrame:
    """Retrain the random forest fraud model on the stored features and show its performance report."""
    train_model(warehouse, SplitPeriods(training_start), forest)
    return warehouse.read(PERFORMANCE_REPORT)


def card_score(warehouse: Warehouse, *, after: date) -> DataFrame:
    """Score transactions after the given date using the stored features and the saved random forest."""
    return score_transactions(warehouse, after)


def card_labels(warehouse: Warehouse, *, files: str) -> DataFrame:
    """Upsert new transactions and late-arriving labels from CSV files by id, then update features and scores."""
    return (
        apply_delivery(warehouse, read_csv(warehouse.spark, files, TRANSACTION_SCHEMA))
        .groupBy("outcome")
        .count()
    )


def retail_fraud(
    warehouse: Warehouse,
    *,
    orders: str,
    details: str,
    ip_location: str,
    ip_privacy: str,
    boosted: bool = False,
    forest: EnsembleSize = FOREST_SIZE,
    boosting: EnsembleSize = BOOSTING_SIZE,
) -> DataFrame:
    """Load order CSV files, enrich them from Parquet IP ranges, train and flag fraud. Interrupted runs resume."""
    pipeline = RetailFraudPipeline(
        warehouse, orders, details, ip_location, ip_privacy, forest
    )
    if boosted:
        pipeline.run(stop_after="load")
        enrichment.store_enriched_projected(
            warehouse, warehouse.read(ORDERS), pipeline.enricher()
        )
        return detect_fraud_boosted(warehouse, boosting)
    print(f"stages run: {', '.join(pipeline.run()) or 'none'}")
    return pipeline.flagged_orders()


def retail_score(
    warehouse: Warehouse, *, table: str = NEW_TRANSACTIONS, boosted: bool = False
) -> DataFrame:
    """Flag fraud in a stored table of enriched orders with a model saved by retail-fraud. Labels are not required."""
    return score_orders(warehouse, table, boosted=boosted)


def payment_fraud(warehouse: Warehouse, *, payments: str) -> DataFrame:
    """Rebalance classes in a Parquet table of anonymised payments, fit a logistic regression and store predictions."""
    return detect_rare_fraud(warehouse, warehouse.spark.read.parquet(payments))


def payment_score(warehouse: Warehouse, *, payments: str) -> DataFrame:
    """Score a Parquet table of unlabelled payments with the model saved by payment-fraud."""
    return score_payments(warehouse, warehouse.spark.read.parquet(payments))


def churn(
    warehouse: Warehouse,
    *,
    demographics: str,
    services: str,
    forest: EnsembleSize = FOREST_SIZE,
) -> DataFrame:
    """Profile Parquet tables of subscribers and services and predict churn. With --schema, publish catalog views."""
    if warehouse.schema:
        publish_catalog_views(warehouse, demographics, services)
    subscribers_df = publish_views(
        *map(warehouse.spark.read.parquet, (demographics, services))
    )
    profile_subscriptions(warehouse, subscribers_df)
    return predict_churn(warehouse, subscribers_df, forest)


def churn_score(warehouse: Warehouse, *, table: str | None = None) -> DataFrame:
    """Score a catalog table (default: the published training view) with the model saved by churn."""
    return score_subscribers(warehouse, table or warehouse.catalog_name(TRAINING_VIEW))


def survival(
    warehouse: Warehouse,
    *,
    files: str,
    forest: EnsembleSize = FOREST_SIZE,
    boosting: EnsembleSize = BOOSTING_SIZE,
) -> DataFrame:
    """Encode features from passenger CSV files and compare six classifiers on them."""
    complete_df = passengers.prepare_passengers(warehouse, files).dropna()
    columns = passengers.KEY, passengers.INPUTS, passengers.LABEL
    comparison_df = compare_classifiers(
        complete_df, *columns, classifiers=standard_classifiers(forest, boosting)
    )
    return warehouse.replace("classifier_comparison", comparison_df)


def survival_submission(
    warehouse: Warehouse, *, files: str, submission: str, training: str | None = None
) -> DataFrame:
    """Predict survival for unlabelled passenger CSV files with the saved model, or train first on --training."""
    if training:
        train_survival(warehouse, training)
    return write_submission(warehouse, files, submission)


def cover_type(
    warehouse: Warehouse, *, files: str, forest: EnsembleSize = cover.FOREST_SIZE
) -> DataFrame:
    """Load terrain CSV files and predict cover type with a decision tree and a random forest."""
    cells_df = load_cells(warehouse, files).withColumnRenamed("row_id", "cell_id")
    return cover.classify_cells(warehouse, cells_df.dropna(), forest)


def customer_spend(warehouse: Warehouse, *, files: str) -> DataFrame:
    """Load customer CSV files and predict each customer's yearly spend."""
    return predict_spend(warehouse, load_customers(warehouse, files))


def spend_score(warehouse: Warehouse, *, customers: str) -> DataFrame:
    """Predict yearly spend for a Parquet table of customers with the model that customer-spend saved."""
    return score_customers(warehouse, warehouse.spark.read.parquet(customers))


def pii_scan(
    warehouse: Warehouse, *, files: str, extra_pattern: str | None = None
) -> DataFrame:
    """Load exported posts and store those that contain PII. Only their ids are shown."""
    scanner = (
        PiiScanner().adding(extra=extra_pattern) if extra_pattern else PiiScanner()
    )
    return warehouse.replace(
        "posts_with_pii", scanner.scan(load_posts(warehouse, files), "text")
    ).drop("text")


def stream(
    warehouse: Warehouse, *, job: str, arrivals: str, interval: str | None = None
) -> None:
    """Update a table from a stream of Parquet files. Without --interval, stop once all files are processed."""
    STREAMS[job](warehouse, Arrivals(arrivals, interval=interval)).awaitTermination()


def stream_orders(
    warehouse: Warehouse,
    *,
    arrivals: str,
    ip_location: str,
    ip_privacy: str,
    score: bool = False,
    interval: str | None = None,
) -> None:
    """Geolocate incoming orders or, with --score, flag fraud using the model and order lines saved by retail-fraud."""
    source = Arrivals(arrivals, interval=interval)
    ip_ranges = map(warehouse.spark.read.parquet, (ip_location, ip_privacy))
    if score:
        enricher = enrichment.OrderEnricher.of(
            warehouse.read(ORDER_DETAILS), *ip_ranges
        )
        start_order_scoring(warehouse, source, enricher).awaitTermination()
    else:
        locate_arriving_orders(warehouse, source, *ip_ranges).awaitTermination()


def analyse(warehouse: Warehouse, *, subject: str, name: str, data: str) -> DataFrame:
    """Run a subject's predefined query on a directory of Parquet tables and store the result under the query name."""
    query = getattr(import_module(f"featureworks.plans.{subject}.queries"), name)
    return warehouse.replace(name, query(warehouse.spark, data))


def sql(warehouse: Warehouse, *, query: str, into: str | None = None) -> DataFrame:
    """Run SQL with {name} placeholders for warehouse tables, and optionally store the result as a table."""
    return (
        warehouse.replace(into, warehouse.sql(query)) if into else warehouse.sql(query)
    )


COMMANDS = (
    card_fraud,
    card_refresh,
    card_train,
    card_score,
    card_labels,
    retail_fraud,
    retail_score,
    payment_fraud,
    payment_score,
    churn,
    churn_score,
    survival,
    survival_submission,
    cover_type,
    customer_spend,
    spend_score,
    pii_scan,
    stream,
    stream_orders,
    analyse,
    sql,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS`` and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="featureworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    type_converters = {date: date.fromisoformat, EnsembleSize: _ensemble_size}
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output",
            required=True,
            help="the warehouse folder, on storage that all executors reach",
        )
        subparser.add_argument(
            "--schema", help="also publish the tables in this catalog schema"
        )
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.annotation is bool:
                subparser.add_argument(f"--{_to_kebab_case(name)}", action="store_true")
            elif parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{_to_kebab_case(name)}",
                    type=type_converters.get(parameter.annotation, str),
                    metavar=(
                        "TREES,DEPTH" if parameter.annotation is EnsembleSize else None
                    ),
                    choices=CHOICES.get(name),
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                )
    return parser


def _ensemble_size(text: str) -> EnsembleSize:
    return EnsembleSize(*map(int, text.split(",")))


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv``, run the selected command and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("featureworks").setLevel(logging.INFO)
    spark = spark or build_session(f"featureworks {_to_kebab_case(command.__name__)}")
    result_df = command(
        Warehouse(spark, options.pop("output"), options.pop("schema")), **options
    )
    if result_df is not None:
        result_df.show()
