"""Jobs over the tables stored under one folder, one function per report.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns the report as a DataFrame; the
plan runs when the caller acts on it. Jobs that keep state or write
output use the session's shared checkpoint folder for it.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from sessionlens.functions import batches, billing, history, prompts, usage
from sessionlens.functions.tokens import default_encoding_spec
from sessionlens.operators import analytics, approx, compare, features, lookup, quality, ranking, replies, risk
from sessionlens.plans.incremental import build_session_features, read_output
from sessionlens.session import ensure_checkpoints, scratch_path
from sessionlens.sources.ingest import read_raw, type_rows
from sessionlens.sources.tables import feature_records as records_of
from sessionlens.plans.feature_job import run_feature_build
from sessionlens.sources.tables import read_features, read_table, run_stored_query, table_path
from sessionlens.streaming import tables as streams
from sessionlens.streaming.late import late_attempts as late_rows


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exercise_results")


def _expected(spark: SparkSession, root: str) -> DataFrame:
    return read_features(spark, root, "features_expected")


def _actual(spark: SparkSession, root: str) -> DataFrame:
    return read_features(spark, root, "features_actual")


# --- the attempt log ---------------------------------------------------------


def ingest_exercise_results(spark: SparkSession, root: str) -> DataFrame:
    """The attempt files typed with the declared 28-column schema."""
    return type_rows(read_raw(spark, table_path(root, "exercise_results")))[0]


def session_features(spark: SparkSession, root: str) -> DataFrame:
    """One 33-column feature row per session of the attempt log."""
    return features.session_features(_attempts(spark, root))


def session_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The ten session attributes collapsed per session."""
    return features.session_attributes(_attempts(spark, root))


def quality_reason_flags(spark: SparkSession, root: str) -> DataFrame:
    """The eight quality-reason flags collapsed per session."""
    return features.quality_reason_flags(_attempts(spark, root))


def leave_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Attempts left for each known reason, per session."""
    return features.leave_reason_counts(_attempts(spark, root))


def session_training_summary(spark: SparkSession, root: str) -> DataFrame:
    """Prescribed repeats, training time, accuracy and attempts per session."""
    return features.session_training_summary(_attempts(spark, root))


def distinct_exercises(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exercise names per session."""
    return features.distinct_exercises(_attempts(spark, root))


def wrong_repeats_by_exercise(spark: SparkSession, root: str) -> DataFrame:
    """Wrong repetitions and attempts per session and exercise."""
    return features.wrong_repeats_by_exercise(_attempts(spark, root))


def rank_exercises_by_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each session's exercises numbered by wrong repetitions."""
    return ranking.rank_exercises_by_errors(_attempts(spark, root))


def most_incorrect_exercise(spark: SparkSession, root: str) -> DataFrame:
    """Each session's exercise with the most wrong repetitions."""
    return features.most_incorrect_exercise(_attempts(spark, root))


def skipped_exercises(spark: SparkSession, root: str) -> DataFrame:
    """Every attempt left before its end."""
    return features.skipped_exercises(_attempts(spark, root))


def rank_skipped_exercises(spark: SparkSession, root: str) -> DataFrame:
    """Each session's skipped attempts numbered in exercise order."""
    return ranking.rank_skipped_exercises(_attempts(spark, root))


def first_exercise_skipped(spark: SparkSession, root: str) -> DataFrame:
    """Each session's earliest skipped exercise."""
    return features.first_exercise_skipped(_attempts(spark, root))


def distinct_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct session keys with their attempt counts."""
    return features.distinct_sessions(_attempts(spark, root))


def session_duration(spark: SparkSession, root: str) -> DataFrame:
    """First and last attempt time per session and the span between."""
    return features.session_duration(_attempts(spark, root))


def sessions_with_conflicting_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose rows disagree on a session attribute."""
    return quality.sessions_with_conflicting_attributes(_attempts(spark, root))


def repeated_attempt_rows(spark: SparkSession, root: str) -> DataFrame:
    """Attempt rows uploaded more than once."""
    return quality.repeated_attempt_rows(_attempts(spark, root))


def patient_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, attempts, training time and active period per patient."""
    return analytics.patient_rollup(_attempts(spark, root))


def patient_progress(spark: SparkSession, root: str) -> DataFrame:
    """Change in accuracy and training time from each patient's previous session."""
    return analytics.patient_progress(_attempts(spark, root))


def exercise_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Mistakes, accuracy and skips per exercise across all sessions."""
    return analytics.exercise_difficulty(_attempts(spark, root))


def skip_reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Skips per leave reason and exercise."""
    return analytics.skip_reason_breakdown(_attempts(spark, root))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, sessions, patients, training time and skips per UTC day."""
    return analytics.daily_activity(_attempts(spark, root))


def approx_distinct_patients_by_therapy(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct patients per therapy."""
    return approx.approx_distinct_patients_by_therapy(_attempts(spark, root))


def approx_daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sessions and patients per UTC day."""
    return approx.approx_daily_sessions(_attempts(spark, root))


def approx_top_wrong_exercises(spark: SparkSession, root: str) -> DataFrame:
    """The ten exercises with the most wrong repetitions."""
    return approx.approx_top_wrong_exercises(_attempts(spark, root))


def training_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate training-time percentiles per exercise."""
    return approx.training_time_quantiles(_attempts(spark, root))


def late_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Attempt rows, flagged where they arrive over an hour late, in file arrival order."""
    return late_rows(spark.read.parquet(table_path(root, "exercise_results")))


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The attempt table read with its declared schema."""
    return _attempts(spark, root)


def sql_file_query(spark: SparkSession, root: str) -> DataFrame:
    """Per-session totals from the stored SQL query, run over the attempt table."""
    path = str(resources.files("sessionlens.sources.stored").joinpath("session_totals.sql"))
    return run_stored_query(spark, path, {"keep_null_key": True}, attempts=_attempts(spark, root))


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """The feature table written to shared storage, replacing earlier output, and read back."""
    return run_feature_build(spark, table_path(root, "exercise_results"), scratch_path(spark, "features"))


# --- feature tables ----------------------------------------------------------


def first_record_per_session(spark: SparkSession, root: str) -> DataFrame:
    """One whole feature row per session key."""
    return lookup.first_record_per_session(_expected(spark, root))


def sort_by_session(spark: SparkSession, root: str) -> DataFrame:
    """The feature table ordered by session key."""
    return lookup.sort_by_session(_expected(spark, root))


def feature_records(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row as a JSON record."""
    return records_of(_expected(spark, root))


def latest_session_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's most recent session features."""
    return lookup.latest_session_per_patient(_expected(spark, root))


def feature_table_checks(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows that break the table's laws, one row per failed check."""
    return quality.feature_table_checks(_expected(spark, root))


def duplicate_feature_keys(spark: SparkSession, root: str) -> DataFrame:
    """Session keys repeated within either feature run."""
    return quality.duplicate_feature_keys({"features_expected": _expected(spark, root), "features_actual": _actual(spark, root)})


def therapy_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, not-OK share, accuracy, pain and training time per therapy."""
    return analytics.therapy_outcomes(_expected(spark, root))


def quality_reason_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions citing each quality reason, per therapy."""
    return analytics.quality_reason_rates(_expected(spark, root))


def most_incorrect_frequency(spark: SparkSession, root: str) -> DataFrame:
    """The ten exercises most often a session's most incorrect."""
    return analytics.most_incorrect_frequency(_expected(spark, root))


# --- comparing two feature runs ------------------------------------------------


def align_tables(spark: SparkSession, root: str) -> DataFrame:
    """Expected and actual feature values side by side for the shared keys."""
    return compare.align_tables(_expected(spark, root), _actual(spark, root))


def diff_masked(spark: SparkSession, root: str) -> DataFrame:
    """Both feature runs side by side per shared key, equal cells blanked."""
    return compare.diff_masked(_expected(spark, root), _actual(spark, root))


def common_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session keys present in both feature runs."""
    return compare.common_sessions(_expected(spark, root), _actual(spark, root))


def common_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns both feature runs share, with their types."""
    return compare.common_columns(_expected(spark, root), _actual(spark, root))


def restrict_to_common_keys(spark: SparkSession, root: str) -> DataFrame:
    """Expected feature rows whose key is in the actual run."""
    return compare.restrict_to_common_keys(_expected(spark, root), _actual(spark, root))


def diff_columns(spark: SparkSession, root: str) -> DataFrame:
    """Shared columns that differ between the runs, with counts."""
    return compare.diff_columns(_expected(spark, root), _actual(spark, root))


def diff_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every differing cell of the shared keys and columns."""
    return compare.diff_cells(_expected(spark, root), _actual(spark, root))


def diff_ignoring_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Differing cells, without missing-against-'None' pairs."""
    return compare.diff_ignoring_sentinel(_expected(spark, root), _actual(spark, root))


def tables_match(spark: SparkSession, root: str) -> DataFrame:
    """Whether the two feature runs match, with mismatch counts."""
    return compare.tables_match(_expected(spark, root), _actual(spark, root))


def one_sided_keys(spark: SparkSession, root: str) -> DataFrame:
    """Session keys found in only one feature run."""
    return compare.one_sided_keys(_expected(spark, root), _actual(spark, root))


def compare_feature_runs(spark: SparkSession, root: str) -> DataFrame:
    """The difference report between the two feature runs."""
    return compare.compare_feature_runs(_expected(spark, root), _actual(spark, root))


# --- prompts, requests and replies ---------------------------------------------


def _templates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prompt_templates")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "message_requests")


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_replies")


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_prices")


def session_context(spark: SparkSession, root: str) -> DataFrame:
    """Printed prompt fields and scenario flag per feature row."""
    return prompts.session_context(_expected(spark, root))


def format_values(spark: SparkSession, root: str) -> DataFrame:
    """Every feature value as prompt text."""
    return prompts.format_values(_expected(spark, root))


def render_template(spark: SparkSession, root: str) -> DataFrame:
    """Every current template rendered from every feature row."""
    return prompts.render_templates(_expected(spark, root), _templates(spark, root))


def scenario_prompt(spark: SparkSession, root: str) -> DataFrame:
    """The OK or not-OK scenario text per feature row."""
    return prompts.scenario_prompt(_expected(spark, root), _templates(spark, root))


def user_prompt(spark: SparkSession, root: str) -> DataFrame:
    """The full user prompt per feature row."""
    return prompts.user_prompt(_expected(spark, root), _templates(spark, root))


def review_sample(spark: SparkSession, root: str) -> DataFrame:
    """One seeded sample OK and not-OK session per therapy with its prompt."""
    return prompts.review_sample(_expected(spark, root), _templates(spark, root), seed=0)


def chat_requests(spark: SparkSession, root: str) -> DataFrame:
    """The chat request of every resolvable message request."""
    return prompts.chat_requests(_requests(spark, root), _expected(spark, root), _templates(spark, root))


def lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every message request marked found or unknown."""
    return lookup.lookup_requests(_requests(spark, root), _expected(spark, root))


def repeated_requests(spark: SparkSession, root: str) -> DataFrame:
    """Sessions requested more than once."""
    return analytics.repeated_requests(_requests(spark, root))


def nok_sessions_without_request(spark: SparkSession, root: str) -> DataFrame:
    """Not-OK sessions with no follow-up request."""
    return analytics.nok_sessions_without_request(_expected(spark, root), _requests(spark, root))


def unpriced_model_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose model has no price."""
    return usage.unpriced_model_requests(_requests(spark, root), _prices(spark, root))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and characters of each stored reply text."""
    return usage.count_reply_tokens(_replies(spark, root), default_encoding_spec())


def token_usage(spark: SparkSession, root: str) -> DataFrame:
    """Input and output tokens and cost of each answered request."""
    return usage.token_usage(
        _requests(spark, root), _replies(spark, root), _expected(spark, root), _templates(spark, root), _prices(spark, root), default_encoding_spec()
    )


def message_cost_by_model_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily replies, output tokens and output cost per model."""
    return usage.message_cost_by_model_day(_replies(spark, root), _prices(spark, root), default_encoding_spec())


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, final status and timing of each request's calls."""
    return replies.retry_outcomes(_replies(spark, root))


def rate_limited_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly share of rate-limited calls."""
    return replies.rate_limited_share_by_hour(_replies(spark, root))


def resume_message_generation(spark: SparkSession, root: str) -> DataFrame:
    """Requests that still need a model call after a stopped run."""
    return replies.resume_message_generation(_requests(spark, root), _replies(spark, root))


def message_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day of request: requests found, answered, failed and untried."""
    return analytics.message_funnel(_requests(spark, root), _expected(spark, root), _replies(spark, root))


def therapy_skip_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per therapy: sessions, attempts, skips, skip share and sessions left early."""
    return analytics.therapy_skip_rates(_attempts(spark, root))


def patient_adherence(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: repetitions done of those prescribed, and days between sessions."""
    return analytics.patient_adherence(_attempts(spark, root))


def reply_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per model and day: seconds from request to first successful reply."""
    ensure_checkpoints(spark)
    return replies.reply_latency(_requests(spark, root), _replies(spark, root))


def check_stored_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored replies checked against the message rules, those held back written apart."""
    return replies.store_checked_messages(_replies(spark, root), scratch_path(spark, "checked-messages"))


def reconcile_chat_bill(spark: SparkSession, root: str) -> DataFrame:
    """The provider's bill against own token counts and costs, call by call."""
    local = billing.local_usage(
        _requests(spark, root), _replies(spark, root), _expected(spark, root), _templates(spark, root), _prices(spark, root), default_encoding_spec()
    )
    return billing.reconcile_bill(read_table(spark, root, "chat_usage"), local)


def message_batch_file(spark: SparkSession, root: str) -> DataFrame:
    """All unanswered requests, written as batch files for the chat provider."""
    ensure_checkpoints(spark)
    batch = batches.message_batch(_requests(spark, root), _replies(spark, root), _expected(spark, root), _templates(spark, root))
    return batches.write_message_batch(batch, scratch_path(spark, "message-batch"))


def prompts_with_history(spark: SparkSession, root: str) -> DataFrame:
    """The prompt of each requested session with summaries of the patient's latest three earlier ones."""
    ensure_checkpoints(spark)
    return history.prompts_with_history(_requests(spark, root), _expected(spark, root), _templates(spark, root))


def next_session_risk(spark: SparkSession, root: str) -> DataFrame:
    """After each session, the risk that the patient's next one goes wrong."""
    ensure_checkpoints(spark)
    return risk.next_session_risk(_expected(spark, root))


# --- streams -------------------------------------------------------------------


def streaming_session_features(spark: SparkSession, root: str) -> DataFrame:
    """Session features from the attempt files read as a stream."""
    work = scratch_path(spark, "session-features-stream")
    return streams.streaming_session_features(spark, root, f"{work}/store", f"{work}/checkpoint", "exercise_results.parquet")


def streaming_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity from the attempt files read as a stream."""
    work = scratch_path(spark, "daily-activity-stream")
    return streams.streaming_daily_activity(spark, root, f"{work}/store", f"{work}/checkpoint", "exercise_results.parquet")


def streaming_reply_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-model reply usage from the reply files read as a stream."""
    work = scratch_path(spark, "reply-usage-stream")
    return streams.streaming_reply_usage(
        spark, root, _prices(spark, root), default_encoding_spec(), f"{work}/store", f"{work}/checkpoint", "chat_replies.parquet"
    )


def stored_session_features(spark: SparkSession, root: str) -> DataFrame:
    """Build the stored feature table from the whole attempt log and read it back."""
    store = scratch_path(spark, "session-features")
    build_session_features(spark, store, _attempts(spark, root))
    return read_output(spark, store)
