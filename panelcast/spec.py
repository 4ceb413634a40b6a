"""The panel spec: which columns play which role.

A panel is a long table with one row per series and time step. Nothing downstream
hard-codes a column name; every operator takes a spec.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    id: str = "id"
    keys: tuple[str, ...] = ("code", "sub_code", "sub_category", "horizon")
    time: str = "ts_index"
    target: str = "y_target"
    weight: str = "weight"
    lags: tuple[int, ...] = (1, 2, 3, 7, 14, 30)
    windows: tuple[int, ...] = (7, 14, 30)
    label: str = "group_id"
    flag: str = "is_test"
    # Keys that carry a target-mean encoding: (key column, feature name).
    mean_keys: tuple[tuple[str, str], ...] = (("sub_category", "category_mean"), ("code", "code_mean"))
    string_keys: tuple[str, ...] = ("code", "sub_code", "sub_category")

    @property
    def reserved(self) -> tuple[str, ...]:
        return (self.id, *self.keys, self.time, self.target, self.weight)

    def feature_columns(self, columns) -> list[str]:
        """Raw numeric inputs: every stored column that has no role in the spec."""
        return [c for c in columns if c not in self.reserved]

    def derived_columns(self) -> list[str]:
        cols = [self.label]
        cols += [f"lag_{k}" for k in self.lags]
        for w in self.windows:
            cols += [f"rolling_mean_{w}", f"rolling_std_{w}"]
        cols += ["time", "time_sq"]
        cols += [name for _, name in self.mean_keys]
        return cols


DEFAULT_SPEC = PanelSpec()
