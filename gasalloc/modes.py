"""Weather series and the run modes that select them."""

from __future__ import annotations

from dataclasses import dataclass

# Publication kinds in priority order: final, same day, then one to six days ahead.
KINDS = ("C", "I", "P", "P1", "P2", "P3", "P4", "P5")
# Publication slots in priority order: evening, then morning.
SLOTS = ("WKR_18", "WKR_11")


@dataclass(frozen=True)
class Series:
    """A weather series, identified by its publication kind and daily slot."""

    kind: str
    slot: str

    def __str__(self) -> str:
        return f"{self.kind}/{self.slot}"

    @property
    def priority(self) -> int:
        """Lower values take precedence. The tens digit is the kind's rank and the units digit is the slot's."""
        return 10 * (KINDS.index(self.kind) + 1) + SLOTS.index(self.slot) + 1


ALL_SERIES = tuple(Series(kind, slot) for kind in KINDS for slot in SLOTS)
FINAL_SERIES = Series("C", "WKR_18")
FORECAST_SERIES = Series("I", "WKR_11")

BEST = "best"
FINAL = "cons"
FORECAST = "prev"
STANDARD_MODES = {BEST: None, FINAL: FINAL_SERIES, FORECAST: FORECAST_SERIES}


def parse_mode_series(mode: str) -> Series | None:
    """Return the series that a mode reads, or None for ``best``, which may use any series.

    Besides the standard modes, a series can be specified by kind (case-insensitive)
    and hour, such as ``c_11`` or ``P3_18``.
    """
    if mode in STANDARD_MODES:
        return STANDARD_MODES[mode]
    series = Series(mode[:-3].upper(), f"WKR_{mode[-2:]}")
    if series not in ALL_SERIES:
        raise ValueError(
            f"unknown mode {mode!r}: use {', '.join(STANDARD_MODES)} or a series such as 'p1_11'"
        )
    return series
