"""Pipeline run configuration: layer locations and curation settings."""

import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import permutations
from pathlib import PurePosixPath

from kegstack.fields import CURATED_FIELDS, LOCATION_FIELDS
from kegstack.functions.parsing import CONVERTERS

RUN_MODES = ("errorifexists", "overwrite")

_COLUMN_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")
_RESERVED_COLUMNS = ("failed_fields", "file_name")
_LOCATION_PATTERN = re.compile(
    r"(?:\w+:(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.DOTALL
)


@dataclass(frozen=True)
class Layers:
    """Storage locations for a run, as paths or URIs on any Hadoop-compatible file system.

    Outputs may be nested in the bronze folder, alongside the snapshots. Without an ``alerts``
    location, failures are still logged and raised but not persisted.
    """

    bronze: str
    silver: str
    gold: str
    alerts: str | None = None

    def __post_init__(self) -> None:
        layer_paths = {
            name: _normalise_location(path)
            for name, path in vars(self).items()
            if path is not None
        }
        for outer, inner in permutations(layer_paths, 2):
            # Overwriting an output would also remove any location nested inside it.
            if outer != "bronze" and layer_paths[inner].is_relative_to(
                layer_paths[outer]
            ):
                raise ValueError(
                    f"the {inner} location must not lie within the {outer} location"
                )

    @classmethod
    def under(cls, root: str) -> "Layers":
        """Return the default layout, with one folder per layer under ``root``."""
        root = root.rstrip("/")
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/alerts")


@dataclass(frozen=True)
class CurationSettings:
    """Settings for the bronze-to-silver transformation, shared by batch and streaming jobs.

    Attributes:
        field_sources: maps a field renamed by the upstream API to the JSON fields to try in order.
            The first non-null value is used.
        standardise: lowercase and trim the curated fields, treating blank strings as null.
        location: the column used to partition silver and aggregate gold.
        typed_fields: additional silver fields, each mapped to a type in ``CONVERTERS``. Values
            that fail conversion become null and are counted in the ``failed_fields`` column.
    """

    field_sources: Mapping[str, Sequence[str]] = field(default_factory=dict)
    standardise: bool = False
    location: str = "city"
    typed_fields: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.location not in LOCATION_FIELDS:
            raise ValueError(
                f"location must be one of {LOCATION_FIELDS}, not {self.location!r}"
            )
        for name, data_type in self.typed_fields.items():
            if not _COLUMN_NAME_PATTERN.fullmatch(name) or name in (
                *CURATED_FIELDS,
                *_RESERVED_COLUMNS,
            ):
                raise ValueError(f"{name!r} cannot be the name of a typed field")
            if data_type not in CONVERTERS:
                raise ValueError(
                    f"the type of {name!r} must be one of {tuple(CONVERTERS)}"
                )
        for name, sources in self.field_sources.items():
            if name not in self.fields:
                raise ValueError(
                    f"{name!r} is not one of silver's fields {self.fields}"
                )
            if isinstance(sources, str) or not sources:
                raise ValueError(
                    f"the sources of {name!r} must be a list of field names"
                )

    @property
    def fields(self) -> tuple[str, ...]:
        """The fields extracted from each record."""
        return (*CURATED_FIELDS, *self.typed_fields)

    @property
    def silver_schema(self) -> str:
        """The DDL schema for reading a silver table written with these settings."""
        audit_columns = {"failed_fields": "int"} if self.typed_fields else {}
        columns = {
            **dict.fromkeys(CURATED_FIELDS, "string"),
            **self.typed_fields,
            **audit_columns,
        }
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


DEFAULT_CURATION = CurationSettings()


@dataclass(frozen=True)
class RunSettings:
    """Settings for a single pipeline run.

    Attributes:
        layers: the input and output locations.
        curation: settings for the bronze-to-silver transformation.
        app_name: the name of the Spark application.
        storage_options: Hadoop file system options. They may contain secrets and are never printed.
        multi_line: read each snapshot file as one JSON document, which may span multiple lines.
        mode: whether to fail or overwrite when silver or gold already exists.
        gated: run quality checks on the new snapshot and then each layer, aborting on failure.
    """

    layers: Layers
    curation: CurationSettings = DEFAULT_CURATION
    app_name: str = "kegstack"
    storage_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    multi_line: bool = False
    mode: str = "errorifexists"
    gated: bool = False

    def __post_init__(self) -> None:
        if self.mode not in RUN_MODES:
            raise ValueError(f"mode must be one of {RUN_MODES}, not {self.mode!r}")

    def at(self, **locations: str) -> "RunSettings":
        """Return a copy of these settings with the given layer locations overridden."""
        return replace(self, layers=replace(self.layers, **locations))


def load_settings(path: str) -> RunSettings:
    """Load settings from a TOML file whose keys are the attributes of ``RunSettings``.

    To keep credentials out of the file, its ``storage_secrets`` table maps a storage option to the
    name of the environment variable that holds the value.
    """
    with open(path, "rb") as file:
        config = tomllib.load(file)
    options = config.pop("storage_options", {})
    for option, env_var in config.pop("storage_secrets", {}).items():
        if env_var not in os.environ:
            # Omit the variable name from the error in case the secret itself was entered instead.
            raise ValueError(f"the environment variable named for {option} is not set")
        options[option] = os.environ[env_var]
    layers = Layers(**config.pop("layers", {}))
    curation = CurationSettings(**config.pop("curation", {}))
    return RunSettings(layers, curation, storage_options=options, **config)


def _normalise_location(location: str) -> PurePosixPath:
    """Normalise a relative path, absolute path or URI to a canonical form for comparison."""
    host, path = _LOCATION_PATTERN.fullmatch(location).groups(default="")
    path = os.path.normpath(path) if host else os.path.abspath(path)
    return PurePosixPath(f"{host}:", path.lstrip("/"))
