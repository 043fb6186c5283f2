"""Several tables that change together.

Each release is one small file that names the folders of every table. It is written
last, in one step, so readers see all tables of one release or of the one before, also
after a run that stopped midway. Later releases touch no earlier folder, and a table
that only grows takes over the folders it had.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart import fs
from specmart.sinks.files import write_single_text_file


class Releases:
    """The releases of a group of tables under ``folder``, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def numbers(self) -> list[int]:
        listing = f"{self.folder}/releases"
        if not fs.exists(self.spark, listing):
            return []
        names = (e.name for e in fs.list_entries(self.spark, listing))
        return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())

    def folders(self, number: int | None = None) -> dict[str, list[str]]:
        """Folders of every table in a release, by default the latest; empty before the first."""
        numbers = self.numbers()
        if not numbers:
            return {}
        path = f"{self.folder}/releases/{number or numbers[-1]}.json"
        return json.loads(self.spark.read.text(path).first()[0])

    def read(self, name: str, number: int | None = None) -> DataFrame | None:
        """A table of a release; None if the release does not have it."""
        folders = self.folders(number).get(name)
        return self.spark.read.parquet(*(f"{self.folder}/{f}" for f in folders)) if folders else None

    def read_all(self, name: str) -> DataFrame:
        """A table in every release that has it, with the release's number as ``version``."""
        files = self.spark.read.text([f"{self.folder}/releases/{n}.json" for n in self.numbers()]).select(
            "_metadata.file_name", "value").collect()
        found = {int(f.removesuffix(".json")): json.loads(value).get(name) for f, value in files}
        parts = [self.spark.read.parquet(*(f"{self.folder}/{f}" for f in folders)).select(
            F.lit(number).alias("version"), "*") for number, folders in sorted(found.items()) if folders]
        return reduce(DataFrame.unionByName, parts)

    def release(self, tables: dict[str, DataFrame], grown: dict[str, DataFrame] | None = None) -> int:
        """Write ``tables`` anew and the rows by which others have ``grown``; then make all of them current."""
        before, number = self.folders(), (self.numbers() or [0])[-1] + 1
        # A run that stopped midway may have left folders under this number.
        own = f"tables/{number}-{fs.uuid_hex()}"
        folders = dict(before)
        for name, df in {**tables, **(grown or {})}.items():
            df.write.parquet(f"{self.folder}/{own}/{name}")
            folders[name] = [*(before.get(name, []) if name in (grown or {}) else []), f"{own}/{name}"]
        return self.switch(folders)

    def switch(self, folders: dict[str, list[str]]) -> int:
        """Make tables that are already written, in ``folders`` below this one, current together."""
        number = (self.numbers() or [0])[-1] + 1
        content = self.spark.createDataFrame([(json.dumps(folders),)], "value string")
        write_single_text_file(content, [], f"{self.folder}/releases/{number}.json")
        return number
