"""Column expressions: strict text parsing and time arithmetic."""
from tapeline.functions.timecols import epoch_micros, floor_to_seconds, minute_start

__all__ = [ "epoch_micros", "floor_to_seconds", "minute_start"]
