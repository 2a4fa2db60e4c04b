"""Business rules for filtering postings and publishing metrics."""

from dataclasses import dataclass
from datetime import date

# A fetch run reads pages 0 to MAX_PAGES - 1.
MAX_PAGES = 5

# The portal's level labels that count as junior.
JUNIOR_LEVELS = ("Fresh/entry level", "Junior Executive", "Executive")

# Promotional phrases removed from titles. If two match at the same position, the first listed is used.
SLOGANS = (
    "no interview",
    "fresh grad",
    "entry level",
    "travel opportunities",
    "travelling opportunities",
    "immediate hiring",
    "urgent hiring",
    "urgent",
    "hiring now",
    "fast hire",
)

# The only pay period analysed, and the minimum allowed upper bound of a pay range.
PAY_PERIOD = "Monthly"
PAY_FLOOR = 2000

# Known non-ISO posting date formats in incoming CSV files.
CSV_DATE_FORMATS = ("dd/MM/yyyy", "yyyy/MM/dd")

# Minimum number of distinct postings required to publish a metric.
MIN_POSTINGS = 5

# Skills listed per role, and roles listed per leaderboard.
TOP_SKILLS = 5
TOP_ROLES = 10

# Default as-of date for the named queries, fixed so that results are reproducible.
REPORT_DATE = date(2026, 4, 15)


@dataclass(frozen=True)
class CleaningRules:
    """Criteria a posting must meet to be included in the clean table.

    ``date_formats``, such as ``dd/MM/yyyy``, are tried in order when parsing non-ISO posting dates.
    """

    junior_levels: tuple[str, ...] = JUNIOR_LEVELS
    slogans: tuple[str, ...] = SLOGANS
    pay_period: str = PAY_PERIOD
    pay_floor: int = PAY_FLOOR
    date_formats: tuple[str, ...] = ()


DEFAULT_RULES = CleaningRules()
