"""JSON field extractors that declare the paths and types they depend on.

Spark cannot apply schema pruning to a strict ``from_json``. With fields declared this way, a report's
schema contains only the paths it uses, and the parser skips the rest.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Path = tuple[str, ...]


@dataclass(frozen=True)
class Field:
    """A JSON field: ``read`` extracts it from a parsed object, and ``needs`` maps its required paths to types."""

    read: Callable[[Column], Column]
    needs: Mapping[Path, str]


def json_field(path: str | Path, data_type: str, default: object = None) -> Field:
    """Define a field at ``path`` (a tuple or slash-separated string), using ``default`` if it is missing or null."""
    segments = tuple(path.split("/")) if isinstance(path, str) else path

    def read(value: Column) -> Column:
        for segment in segments:
            value = value[segment]
        return value if default is None else F.coalesce(value, F.lit(default))

    return Field(read, {segments: data_type})


def derived_field(func: Callable[..., Column], *inputs: Field) -> Field:
    """Define a field computed by applying ``func`` to other fields."""
    return Field(
        lambda parsed: func(*(field.read(parsed) for field in inputs)),
        _collect_path_types(inputs),
    )


def build_schema(fields: Iterable[Field]) -> str:
    """Build the minimal struct schema covering all ``fields``. A parent path's type overrides its nested paths."""
    return _build_struct_ddl(_collect_path_types(fields))


def _collect_path_types(fields: Iterable[Field]) -> dict[Path, str]:
    return {
        path: data_type for field in fields for path, data_type in field.needs.items()
    }


def _build_struct_ddl(path_types: Mapping[Path, str]) -> str:
    field_ddls = []
    for name in dict.fromkeys(path[0] for path in path_types):
        nested_types = {
            path[1:]: data_type
            for path, data_type in path_types.items()
            if path[0] == name
        }
        field_ddls.append(
            f"`{name}`: {nested_types.get(()) or _build_struct_ddl(nested_types)}"
        )
    return f"struct<{', '.join(field_ddls)}>"
