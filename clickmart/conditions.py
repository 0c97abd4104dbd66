"""Run conditions of the offline reports.

The offline jobs take one set of conditions per run: optional inclusive date
and age bounds and the target page flow. Five further keys (professions,
cities, gender, keywords, category ids) can be declared; the standard jobs
refuse a run that sets them, because their reports are defined without
them, while ``filter_actions_declared`` applies them as extra filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def _split_list(text: str | None) -> tuple[str, ...]:
    if not text:
        return ()
    return tuple(item.strip() for item in str(text).split(",") if item.strip())


@dataclass(frozen=True)
class RunConditions:
    start_date: str | None = None
    end_date: str | None = None
    age_lo: int | None = None
    age_hi: int | None = None
    target_page_flow: tuple[int, ...] = DEFAULT_FLOW
    professionals: tuple[str, ...] = field(default=())
    city_ids: tuple[int, ...] = field(default=())
    gender: str | None = None
    keywords: tuple[str, ...] = field(default=())
    category_ids: tuple[int, ...] = field(default=())

    UNUSED_KEYS = ("professionals", "city_ids", "gender", "keywords", "category_ids")

    @classmethod
    def from_params(cls, params: dict[str, str]) -> "RunConditions":
        """Build from the string-valued parameter map jobs are configured with.

        Keys: startDate, endDate, startAge, endAge, targetPageFlow,
        professionals, city, gender, keywords, categoryIds; an empty string
        means unset.
        """
        def text(key: str) -> str | None:
            value = params.get(key)
            value = None if value is None else str(value).strip()
            return value or None

        flow = _split_list(text("targetPageFlow"))
        return cls(
            start_date=text("startDate"),
            end_date=text("endDate"),
            age_lo=int(text("startAge")) if text("startAge") else None,
            age_hi=int(text("endAge")) if text("endAge") else None,
            target_page_flow=tuple(int(p) for p in flow) if flow else DEFAULT_FLOW,
            professionals=_split_list(text("professionals")),
            city_ids=tuple(int(c) for c in _split_list(text("city"))),
            gender=text("gender"),
            keywords=_split_list(text("keywords")),
            category_ids=tuple(int(c) for c in _split_list(text("categoryIds"))),
        )

    def require_unused_empty(self) -> None:
        """Refuse conditions that the standard reports do not define."""
        set_keys = [k for k in self.UNUSED_KEYS if getattr(self, k)]
        if set_keys:
            raise ValueError(
                "these conditions are not supported by the standard reports: "
                + ", ".join(set_keys)
            )


# Conditions of the standard offline run.
STANDARD_RUN = RunConditions(
    start_date="2026-11-05",
    end_date="2026-11-25",
    age_lo=20,
    age_hi=50,
    target_page_flow=DEFAULT_FLOW,
)
