"""Composed jobs over a monitor data folder, the stored state they keep, and report plans."""
