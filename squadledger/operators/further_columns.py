"""Pass a roster's extra source columns through a job without name collisions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from squadledger.schemas import PLAYER_COLUMNS

_BASE_COLUMNS = ("row_id", *PLAYER_COLUMNS)


class PassthroughColumns:
    """Temporary aliases for roster columns other than ``row_id`` and the seven player columns.

    A column that collides with one the job ``adds`` is restored as ``listed_<name>``.
    """

    def __init__(
        self, players: DataFrame, adds: Iterable[str] = ("continent",)
    ) -> None:
        extra_cols = [name for name in players.columns if name not in _BASE_COLUMNS]
        self._neutral = {name: f"further_{i}" for i, name in enumerate(extra_cols)}
        self._restored = {alias: name for name, alias in self._neutral.items()}
        self.names = list(self._restored)

        existing_names = {name.lower() for name in players.columns}
        for alias, name in self._restored.items():
            if name.lower() in adds:
                while name.lower() in existing_names:
                    name = f"listed_{name}"
                self._restored[alias] = name

    def set_aside(self, players: DataFrame) -> DataFrame:
        """Rename the passthrough columns to the temporary aliases in ``names``."""
        return players.toDF(
            *[self._neutral.get(name, name) for name in players.columns]
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the passthrough columns' original names, prefixed where they would collide."""
        return df.toDF(*[self._restored.get(name, name) for name in df.columns])
