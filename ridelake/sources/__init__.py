"""Readers for the lake's inputs: landed files, trip rows, the bus log, the
catalog event log and the download manifest."""

from ridelake.sources.tables import LakeSources

__all__ = ["LakeSources"]
