"""Shared domain constants."""

# Tracked product events. Any other event name is treated as noise.
EVENT_NAMES = (
    "signup",
    "visit_pricing",
    "view_docs",
    "connect_repository",
    "create_project",
    "first_pipeline",
    "run_workflow",
    "run_test",
    "successful_pipeline",
    "failed_pipeline",
    "invite_member",
    "use_parallelism",
    "start_trial",
)

# Events that can occur only once per user; duplicates are tracking errors.
ONE_TIME_EVENTS = ("signup", "first_pipeline", "start_trial")

# The only signal derived from CI records instead of product events.
PIPELINE_SIGNAL = "pipelines_run"
TRIAL_SIGNAL = "start_trial"

# Account quadrants mapped to their CRM display labels. PQA means product-qualified account.
QUADRANT_LABELS = {
    "pqa": "PQA",
    "heavy_user": "Heavy user",
    "tyre_kicker": "Tyre kicker",
    "not_now": "Not now",
}
QUADRANTS = tuple(QUADRANT_LABELS)

# Valid call outcomes reported by Sales.
CALL_OUTCOMES = (
    "meeting_booked",
    "not_now",
    "wrong_person",
    "already_talking",
    "no_reply",
)
NOT_CALLED = "not_called"

SCORE_VERSION = "v0"
SCORE_LABEL = f"{SCORE_VERSION}, unvalidated"

# Shown with every list and explanation, because they expose activity data that sales reps must not mention.
OPENERS_RULE = (
    "Open by asking about the buyer's goals, without presuming a need. "
    "Never mention page visits, docs reading, activity counts or dates. "
    "Only a trial that they started themselves may come up."
)

# The grain of every snapshot mart: one row per account per weekly run.
ACCOUNT_RUN_KEY = ["organization_id", "run_date"]
