"""Settings of an incrementality report and the constants behind them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

#: Labels of the two arms in the exports; anything else is invalid.
TEST_LABEL = "test"
CONTROL_LABEL = "control"
#: Event types with a meaning: enrolment in an arm, and a billed ad click that carries cost.
MARK_EVENT = "mark"
SPEND_EVENT = "buying_conversion"
#: A valid device id has exactly this many characters.
USER_ID_LENGTH = 36
#: Money columns hold micro-euros.
MICROS_PER_EURO = 1_000_000

#: Deduplication defaults: repeats at most this many seconds apart are duplicates, before the cutoff below.
DEDUP_GAP_SECONDS = 60
#: The partner started flagging its own duplicates on this day; before it, repeats must be found by time.
DEDUP_CUTOFF = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class SkewSettings:
    """How joins on device ids protect themselves against hot keys such as the all-zero id.

    A key is hot if it holds more than ``bucket_rows`` rows of the large side and more than ``hot_share`` of all its rows,
    so there are fewer than ``1 / hot_share`` hot keys. By default the share is a quarter of an even shuffle partition.
    The rows of a hot key are spread over buckets of about ``bucket_rows`` rows, and the other side is copied to each.
    """

    bucket_rows: int = 2_000_000
    hot_share: float | None = None
    split_hot_keys: bool = True


@dataclass(frozen=True)
class ReportSettings:
    """Options of one report run."""

    revenue_event: str = "purchase"
    #: 'none', 'window' (repeats within the gap before the cutoff) or 'collapse' (one per user and amount).
    dedup: str = "none"
    dedup_gap_seconds: int = DEDUP_GAP_SECONDS
    dedup_cutoff: dt.datetime = DEDUP_CUTOFF
    #: Always test converters instead of conversions for significance.
    use_converters_for_significance: bool = False
    alpha: float = 0.05
    per_campaign_results: bool = True
    skew: SkewSettings = field(default_factory=SkewSettings)

    @property
    def cutoff_epoch(self) -> int:
        cutoff = self.dedup_cutoff
        if cutoff.tzinfo is None:
            cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
        return int(cutoff.timestamp())
