"""Parameters shared by every leaderboard job, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import gcd

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


@dataclass(frozen=True)
class LeaderboardConfig:
    """Window, ranking and streaming parameters.

    ``size_ms`` and ``slide_ms`` describe epoch-aligned event-time windows,
    half-open ``[start, end)``; ``slide_ms == size_ms`` gives tumbling windows.
    ``k`` is the chart and board length. ``delay`` is the watermark delay, the
    out-of-orderness the stream tolerates before a window closes.
    """

    k: int = 100
    size_ms: int = HOUR_MS
    slide_ms: int = 5 * MINUTE_MS
    delay: str = "10 seconds"
    checkpoint_interval: str = "30 seconds"
    # Board history is computed bucket by bucket; one bucket spans this many ms.
    board_bucket_ms: int = HOUR_MS

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("k must be at least 1")
        if self.size_ms <= 0 or self.slide_ms <= 0:
            raise ValueError("window size and slide must be positive")
        if self.slide_ms > self.size_ms:
            raise ValueError("slide must not exceed the window size")
        if self.board_bucket_ms % self.slide_ms:
            raise ValueError("board bucket must be a multiple of the slide")

    @property
    def windows_per_event(self) -> int:
        """How many windows contain any one instant."""
        return -(-self.size_ms // self.slide_ms)

    @property
    def panes_align(self) -> bool:
        """True when each window is a whole number of slide-long panes."""
        return self.size_ms % self.slide_ms == 0

    @property
    def panes(self) -> "LeaderboardConfig":
        """Windows of the same size that start with every pane; a pane lies wholly inside or outside any window."""
        return self.with_(slide_ms=gcd(self.size_ms, self.slide_ms))

    @property
    def delay_ms(self) -> int:
        """The watermark delay in milliseconds."""
        amount, unit = self.delay.split()
        scale = {"millisecond": 1, "second": 1000, "minute": MINUTE_MS, "hour": HOUR_MS}
        return int(float(amount) * scale[unit.rstrip("s")])

    def with_(self, **changes) -> "LeaderboardConfig":
        return replace(self, **changes)


DEFAULT = LeaderboardConfig()
TUMBLING_HOUR = LeaderboardConfig(size_ms=HOUR_MS, slide_ms=HOUR_MS)
DAILY = LeaderboardConfig(size_ms=DAY_MS, slide_ms=DAY_MS, board_bucket_ms=DAY_MS)
LISTENER_DAY = LeaderboardConfig(size_ms=DAY_MS, slide_ms=2 * HOUR_MS, board_bucket_ms=DAY_MS)
