"""Jobs that call a provider directly instead of reading data landed by a collector.

Responses are written to shared storage as soon as they arrive, and downstream steps read them from there.
This avoids calling the provider again if a later step loses an executor.
"""

import logging
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.errors import DataRejected, MissingColumn
from closebell.functions.companies import company_attributes
from closebell.operators.incremental import active_tickers
from closebell.plans import company_run, price_run, runs
from closebell.plans.runs import RunSummary, audited_run
from closebell.plans.trials import create_trial_store
from closebell.session import materialize
from closebell.settings import MAX_ATTEMPTS, FetchPolicy, RefreshPolicy
from closebell.sinks.files import Folder
from closebell.sinks.store import Store
from closebell.sources.bar_answers import flatten_responses, find_incomplete_responses
from closebell.sources.fetching import (
    FETCH_RESULTS,
    fetch_with_retry,
    with_recorded_answers,
)
from closebell.sources.folder import read_table
from closebell.sources.profiles import with_parsed_profile
from closebell.sources.providers import (
    Provider,
    count_bar_lines,
    count_profiles,
    recorded_provider,
    url_provider,
)
from closebell.tables import BAR_FETCHES, COMPANY, PROFILE_FETCHES, Partitioning, Table

logger = logging.getLogger(__name__)

_PROVIDER_CONF_PREFIX = "spark.closebell.provider"

# Default rate limits in calls per second. Replayed responses need less throttling than a live provider.
_LIVE_RATE, _REPLAY_RATE = 2.0, 1000.0

_BY_OUTCOME = Partitioning("outcome", "if(succeeded, 'answers', 'errors')")
BAR_DOWNLOADS = replace(FETCH_RESULTS, name="bar_downloads", partitioning=_BY_OUTCOME)
PROFILE_DOWNLOADS = replace(
    FETCH_RESULTS, name="profile_downloads", partitioning=_BY_OUTCOME
)


@dataclass(frozen=True)
class Service:
    """A provider with its rate limit and retry policy."""

    provider: Provider
    policy: FetchPolicy = FetchPolicy()
    recording: DataFrame | None = None

    @classmethod
    def replaying(
        cls, fetches: DataFrame, policy: FetchPolicy = FetchPolicy.unthrottled()
    ) -> "Service":
        """Create a service that replays each ticker's recorded responses in order."""
        return cls(recorded_provider, policy, fetches)

    @property
    def source(self) -> str:
        return "live" if self.recording is None else "replayed"

    def bars(self, requests: DataFrame) -> DataFrame:
        return fetch_with_retry(
            self._prepared(requests), self.provider, count_bar_lines, self.policy
        )

    def profiles(self, requests: DataFrame) -> DataFrame:
        return fetch_with_retry(
            self._prepared(requests), self.provider, count_profiles, self.policy
        )

    def _prepared(self, requests: DataFrame) -> DataFrame:
        if self.recording is None:
            return requests
        return with_recorded_answers(requests, self.recording, self.policy.max_attempts)


def load_fetch_policy(
    spark: SparkSession, default_rate: float = _LIVE_RATE
) -> FetchPolicy:
    """Build the rate limit and retry policy from the `spark.closebell.provider` settings.

    `callsPerSecond` and `connections` are cluster-wide limits. Each request is attempted at most
    `maxAttempts` times, with at least `retrySeconds` between attempts.
    """

    def get_setting(name: str, default: float) -> float:
        return type(default)(
            spark.conf.get(f"{_PROVIDER_CONF_PREFIX}.{name}", str(default))
        )

    defaults = {
        "callsPerSecond": default_rate,
        "connections": 4,
        "maxAttempts": MAX_ATTEMPTS,
        "retrySeconds": 0.0,
    }
    return FetchPolicy.at_rate(
        *(get_setting(name, default) for name, default in defaults.items())
    )


def load_provider_service(spark: SparkSession, kind: str) -> Service:
    """The provider of `bars` or `profiles` whose URL template is `spark.closebell.provider.<kind>Url`."""
    url_template = spark.conf.get(f"{_PROVIDER_CONF_PREFIX}.{kind}Url", None)
    if not url_template:
        raise ValueError(
            f"set {_PROVIDER_CONF_PREFIX}.{kind}Url to the provider's URL template"
        )
    return Service(url_provider(url_template), load_fetch_policy(spark))


def download_bars(store: Store, requests: DataFrame, service: Service) -> None:
    """Store each request's successful response or final error in the `answers` or `errors` partition."""
    with store.changes() as changes:
        changes.replace(BAR_DOWNLOADS, service.bars(requests))


def download_active_tickers(
    store: Store,
    profile_service: Service,
    bar_service: Service,
    policy: RefreshPolicy = RefreshPolicy(),
) -> None:
    """Download and store each active ticker's profile, then its bars from its refresh start date.

    The downloads run sequentially, so their request rates do not add up when one provider serves both.
    """
    planned_tickers = price_run.make_plan(store, policy).tickers
    with store.changes() as changes:
        changes.replace(
            PROFILE_DOWNLOADS,
            profile_service.profiles(planned_tickers.select("ticker")),
        )
    download_bars(store, planned_tickers.select("ticker", "start_date"), bar_service)


def refresh_from_provider(
    store: Store, service: Service, policy: RefreshPolicy = RefreshPolicy()
) -> RunSummary:
    """Run the price refresh on newly downloaded bars, logging failed tickers with the provider's error."""
    with audited_run(store, runs.STOCK_JOB, runs.PLAN_REFRESH) as run:
        plan = price_run.make_plan(store, policy)
        run.task = runs.EXTRACT_BARS
        results = materialize(service.bars(plan.tickers.select("ticker", "start_date")))
        # Fetching uses only a few connections, so rebalance to parse the responses across the whole cluster.
        responses = results.select("ticker", "payload").hint("rebalance")
        bars = flatten_responses(responses).withColumnRenamed("bar_no", "ingest_seq")
        missing_field_errors = find_incomplete_responses(
            results.select("ticker", "payload")
        ).selectExpr(
            "ticker",
            f"'{MissingColumn.__name__}' AS error_type",
            "'the answer lacks ' || array_join(missing_fields, ', ') AS error_msg",
        )
        fetch_errors = (
            results.filter("NOT succeeded")
            .select(*missing_field_errors.columns)
            .unionByName(missing_field_errors)
        )
        price_run.load(
            run, plan, price_run.extract(run, plan, bars, fetch_errors=fetch_errors)
        )
    return run.summary


def sync_from_provider(store: Store, pages: DataFrame, service: Service) -> RunSummary:
    """Run the company sync on newly downloaded profiles, deduplicating tickers before fetching."""
    with audited_run(store, runs.COMPANY_JOB, runs.READ_ROSTER) as run:
        entries = company_run.get_current_roster(pages)
        run.task = runs.EXTRACT_PROFILES
        requests = with_parsed_profile(
            materialize(service.profiles(entries.select("ticker").distinct()))
        )
        profile_columns = {
            **company_attributes(),
            "succeeded": F.col("profile").isNotNull(),
        }
        company_run.apply_profiles(run, entries, requests.withColumns(profile_columns))
    return run.summary


def keyed_fetch_retry(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay recorded bar responses into a trial store and return the outcome for each active ticker."""
    store = create_trial_store(spark, data_dir, store_dir)
    service = Service.replaying(read_table(spark, data_dir, BAR_FETCHES))
    download_bars(store, active_tickers(store.read(COMPANY)), service)
    return store.read(BAR_DOWNLOADS).selectExpr(
        "ticker",
        "attempts",
        "succeeded",
        "fetch_id",
        "records AS bar_lines",
        "error_type",
    )


def live_provider_fetch(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Download profiles and bars for all active tickers and return one outcome per ticker and `request_kind`.

    See `load_provider_service` for provider configuration. If no provider is configured, log a warning and replay
    the responses recorded in `data_dir` at the configured rate, with `source` set to `replayed`.
    Raises `ValueError` if neither is available.
    """

    def resolve_service(kind: str, recording_table: Table) -> Service:
        conf_key = f"{_PROVIDER_CONF_PREFIX}.{kind}Url"
        if spark.conf.get(conf_key, None) or not Folder(spark, data_dir).exists(
            recording_table.file_name
        ):
            return load_provider_service(spark, kind)
        logger.warning(
            "%s is not set: replaying %s, whatever dates are asked for",
            conf_key,
            recording_table.name,
        )
        return Service.replaying(
            read_table(spark, data_dir, recording_table),
            load_fetch_policy(spark, _REPLAY_RATE),
        )

    def read_outcomes(table: Table, kind: str, service: Service) -> DataFrame:
        label_exprs = (f"'{kind}' AS request_kind", f"'{service.source}' AS source")
        return store.read(table).selectExpr(
            "ticker", *label_exprs, "attempts", "succeeded", "records", "error_type"
        )

    store = create_trial_store(spark, data_dir, store_dir)
    profile_service = resolve_service("profiles", PROFILE_FETCHES)
    bar_service = resolve_service("bars", BAR_FETCHES)
    download_active_tickers(store, profile_service, bar_service)
    return read_outcomes(PROFILE_DOWNLOADS, "profile", profile_service).unionByName(
        read_outcomes(BAR_DOWNLOADS, "bars", bar_service)
    )


def provider_price_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh prices in a trial store from recorded provider responses and return the bars written."""
    store = create_trial_store(spark, data_dir, store_dir)
    with suppress(DataRejected):
        refresh_from_provider(
            store, Service.replaying(read_table(spark, data_dir, BAR_FETCHES))
        )
    return price_run.bars_with_indicators(store)
