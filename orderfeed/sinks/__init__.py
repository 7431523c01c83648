"""Writers of a run's outputs, committed together as one batch."""
