"""Results of writer operators: the main report plus the tables a writer produces."""

from __future__ import annotations

from pyspark.sql import DataFrame


class Result(dict):
    """Named DataFrames a writer produces; ``main`` names the one reported per input row."""

    def __init__(self, main: str, **frames: DataFrame):
        super().__init__(frames)
        self.main = main

    @property
    def report(self) -> DataFrame:
        return self[self.main]
