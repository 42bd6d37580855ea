"""Storage for the outputs of a preparation run, from which the report is built."""

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadflow.settings import Settings
from roadflow.sources import storage
from roadflow.sources.inputs import InputError
from roadflow.sources.tables import YEAR_PARTITION_COLUMNS, load_table, write_table
from roadflow.sources.text_files import read_csv, write_csv

TABLE = "table"
EXPORT = "export"

_RUN_MARKER = "_run.json"
_FINISHED_MARKER = "_finished.json"


class Output(NamedTuple):
    """A Parquet :data:`TABLE` or a CSV :data:`EXPORT`."""

    kind: str
    name: str


@dataclass(frozen=True)
class PreparedFolder:
    """A folder containing ``tables/<name>``, ``exports/<name>`` and their run metadata.

    An output is finished once it has a completion marker with the current run ID. Partial outputs
    have no marker and stale outputs have an earlier run's ID, so neither is treated as a valid
    result.
    """

    spark: SparkSession
    path: str
    run_id: str
    input_dir: str
    settings: Settings

    @classmethod
    def begin(
        cls, spark: SparkSession, path: str, input_dir: str, settings: Settings
    ) -> "PreparedFolder":
        """Start a new run in the folder, invalidating all existing outputs."""
        run_metadata = {"run_id": uuid.uuid4().hex, "input_dir": str(input_dir)}
        marker_json = json.dumps({**run_metadata, "settings": asdict(settings)})
        storage.write_marker(spark, storage.join(path, _RUN_MARKER), marker_json)
        return cls(spark, str(path), settings=settings, **run_metadata)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PreparedFolder":
        """Open the folder's latest run, whether or not it finished."""
        run_metadata = _read_json_marker(spark, storage.join(path, _RUN_MARKER))
        if not run_metadata:
            raise InputError(
                f"{path} holds no prepared tables; run the preparation first"
            )
        settings = Settings.from_dict(run_metadata["settings"])
        return cls(
            spark,
            str(path),
            run_metadata["run_id"],
            run_metadata["input_dir"],
            settings,
        )

    def location(self, output: Output) -> str:
        """Return the output's folder path."""
        return storage.join(self.path, f"{output.kind}s", output.name)

    def is_finished(self, output: Output) -> bool:
        """Return whether the current run has finished writing the output."""
        return self._schema_if_finished(output) is not None

    def require(self, outputs: Iterable[Output]) -> None:
        """Raise :class:`InputError` listing any unfinished outputs."""
        missing = [output for output in outputs if not self.is_finished(output)]
        if missing:
            raise self._lacking(missing)

    def write(self, output: Output, df: DataFrame) -> None:
        """Overwrite an output. Tables with a ``year`` column are partitioned by it."""
        location = self.location(output)
        if output.kind == EXPORT:
            write_csv(df, location)
        else:
            write_table(
                df, location, YEAR_PARTITION_COLUMNS if "year" in df.columns else ()
            )
        marker_json = json.dumps(
            {"run_id": self.run_id, "schema": df.schema.jsonValue()}
        )
        storage.write_marker(
            self.spark, storage.join(location, _FINISHED_MARKER), marker_json
        )

    def read(self, output: Output) -> DataFrame:
        """Read a finished output using the schema it was written with."""
        schema = self._schema_if_finished(output)
        if schema is None:
            raise self._lacking([output])
        reader = read_csv if output.kind == EXPORT else load_table
        return reader(self.spark, self.location(output), schema)

    def table(self, name: str) -> DataFrame:
        """Read a finished table."""
        return self.read(Output(TABLE, name))

    def _lacking(self, outputs: Iterable[Output]) -> InputError:
        names = ", ".join(f"{output.kind} {output.name}" for output in outputs)
        return InputError(f"{self.path} lacks {names}; finish the preparation first")

    def _schema_if_finished(self, output: Output) -> StructType | None:
        marker = _read_json_marker(
            self.spark, storage.join(self.location(output), _FINISHED_MARKER)
        )
        if marker.get("run_id") != self.run_id:
            return None
        return StructType.fromJson(marker["schema"])


def _read_json_marker(spark: SparkSession, path: str) -> dict:
    """Parse a JSON marker file, returning an empty dict if it is missing or partially written."""
    try:
        return json.loads(storage.read_marker(spark, path) or "{}")
    except json.JSONDecodeError:
        return {}
