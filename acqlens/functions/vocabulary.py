"""Names and constants shared by every report.

The values below must stay exactly as written: event names are matched as
stored (case, spaces and invisible characters matter), and labels appear in
published report rows.
"""

from __future__ import annotations

# Funnel stages in order: (sort_order, stage label, event name).
STAGES: tuple[tuple[int, str, str], ...] = (
    (1, "Signup", "signup"),
    (2, "Profile Started", "profile_started"),
    (3, "Profile Completed", "profile_completed"),
    (4, "Verification Submitted", "verification_submitted"),
    (5, "Verified", "verification_approved"),
    (6, "Activated", "first_engagement_completed"),
)

SIGNUP = "signup"
PROFILE_STARTED = "profile_started"
PROFILE_COMPLETED = "profile_completed"
VERIFICATION_SUBMITTED = "verification_submitted"
VERIFICATION_APPROVED = "verification_approved"
FIRST_ENGAGEMENT = "first_engagement_completed"
REJECTION = "verification_rejected"

# Every exact event name that belongs to the funnel (the six stages plus rejection).
FUNNEL_EVENT_NAMES: tuple[str, ...] = tuple(name for _, _, name in STAGES) + (REJECTION,)

# Stages a rejection cancels (sort orders): Verified and Activated.
STAGES_CANCELLED_BY_REJECTION: tuple[int, ...] = (5, 6)

# Acquisition channels as stored in experts.signup_source.
PAID_CHANNELS: tuple[str, ...] = ("paid_search", "paid_social", "linkedin_outreach")
EARNED_CHANNELS: tuple[str, ...] = ("organic", "referral")
UNKNOWN_SOURCE = "unknown"

# Channel categories of the channel report.
CATEGORY_PAID = "Paid"
CATEGORY_EARNED = "Organic/Earned"
CATEGORY_UNKNOWN = "Unknown / Untracked"

# Reporting periods: the overall period and the four quarters of the calendar year.
ALL_PERIOD = "All"
DEFAULT_YEAR = 2024


def quarter_labels(year: int = DEFAULT_YEAR) -> tuple[str, ...]:
    """Quarter period labels of one calendar year, e.g. ``Q1 2024``..``Q4 2024``."""
    return tuple(f"Q{q} {year}" for q in range(1, 5))


DEFAULT_PERIODS: tuple[str, ...] = quarter_labels(DEFAULT_YEAR)

# Campaign label for paid signups without a campaign tag.
UNTAGGED_CAMPAIGN = "[untagged]"

# Statistical and business thresholds.
ACTIVATION_WINDOW_DAYS = 60
COHORT_PERCENTILES: tuple[float, ...] = (0.5, 0.75, 0.9)
CRITICAL_Z = 1.96
SIGNIFICANT = "Significant (95% CI)"
NOT_SIGNIFICANT = "Not significant"
MIN_SIGNUPS_FOR_RATE_RANK = 100
TOP_K = 3
TOP_BY_VOLUME = "Top 3 by volume"
TOP_BY_ACTIVATION_RATE = "Top 3 by activation rate"
TOP_BY_LTV_CAC = "Top 3 by LTV:CAC"
