"""Job settings: the defaults in ``default_settings.json``, with a site's overrides on top."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark.sql.types import StructType

from reelmart.schemas import LOOKUP_HITS, METADATA_LOADS, REVENUE_LOADS

Overrides = Mapping[str, Mapping[str, Any]]
Choice = TypeVar("Choice")

RUN_LOG = "runs"

_SCHEMAS = {
    "revenues": REVENUE_LOADS,
    "metadata": METADATA_LOADS,
    "lookup_hits": LOOKUP_HITS,
}


class SettingsError(ValueError):
    """Raised when a job setting is missing or invalid."""


@dataclass(frozen=True)
class JobSettings:
    """Settings for one job. Use indexing for required settings and ``get`` for optional ones."""

    job_id: str
    root: str
    values: Mapping[str, Any]

    def __getitem__(self, name: str) -> Any:
        if self.values.get(name) is None:
            raise SettingsError(f"job {self.job_id} lacks the setting {name!r}")
        return self.values[name]

    def get(self, name: str, default: Any = None) -> Any:
        return default if self.values.get(name) is None else self.values[name]

    def choose(self, name: str, choices: Mapping[str, Choice]) -> Choice:
        """Return the entry in ``choices`` for the setting's value."""
        if self[name] not in choices:
            raise SettingsError(
                f"job {self.job_id}: {name} must be one of {list(choices)}"
            )
        return choices[self[name]]

    def resolve(self, path: str) -> str:
        """Resolve a path against the warehouse root. Absolute paths and URIs are unchanged."""
        return (
            path
            if path.startswith("/") or urlparse(path).scheme
            else f"{self.root}/{path}"
        )

    def path(self, name: str) -> str:
        return self.resolve(self[name])

    @property
    def run_log(self) -> str:
        return self.resolve(RUN_LOG)

    @property
    def schema(self) -> StructType:
        """The declared schema of the bronze table that the job writes or reads."""
        return self.choose("schema", _SCHEMAS)


def load_settings(root: str, *overrides: Overrides) -> dict[str, JobSettings]:
    """Load all job settings, keyed by job ID. Overrides replace individual settings or add jobs."""
    jobs = json.loads(files(__package__).joinpath("default_settings.json").read_text())
    for layer in overrides:
        for job_id, values in layer.items():
            jobs.setdefault(job_id, {}).update(values)
    return {
        job_id: JobSettings(job_id, root, values) for job_id, values in jobs.items()
    }
