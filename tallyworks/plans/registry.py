"""Every query by name: the public functions of each domain's `queries` module."""

import inspect
import json
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import ConfigurationError
from tallyworks.plans.catalog import queries as catalog
from tallyworks.plans.commerce import queries as commerce
from tallyworks.plans.commerce.periods import Period
from tallyworks.plans.integrity import queries as integrity
from tallyworks.plans.learning import queries as learning
from tallyworks.plans.stores import queries as stores

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (commerce, learning, integrity, catalog, stores)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


class Form(NamedTuple):
    """How an argument of some type is written as text."""

    usage: str
    read: Callable[[str], object]


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _time(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def _period(text: str) -> Period:
    start, end = text.split("..")
    return Period(_day(start), _day(end))


def _periods(text: str) -> dict[str, Period]:
    return {
        name: _period(days)
        for name, days in (part.split(":") for part in text.split(","))
    }


_ARGUMENT_FORMATS = {
    str: Form("TEXT", str),
    int: Form("NUMBER", int),
    float: Form("NUMBER", float),
    date: Form("YYYY-MM-DD|today", _day),
    datetime: Form("YYYY-MM-DDTHH:MM|now", _time),
    Period: Form("START..END", _period),
    Mapping[str, Period]: Form("NAME:START..END,...", _periods),
    Mapping[str, object]: Form("JSON", json.loads),
}


def get_query_arguments(name: str) -> dict[str, Form]:
    """What a query takes besides the session and the folder."""
    further = list(inspect.signature(QUERIES[name]).parameters.values())[2:]
    return {
        argument.name: _ARGUMENT_FORMATS[argument.annotation] for argument in further
    }


def parse_query_arguments(
    name: str, written: Iterable[tuple[str, str]]
) -> dict[str, object]:
    """Turn pairs of name and text into keyword arguments of a query."""
    forms, values = get_query_arguments(name), {}
    for key, text in written:
        if key not in forms:
            raise ConfigurationError(
                f"{name} takes {', '.join(forms) or 'nothing'}, not {key}"
            )
        try:
            values[key] = forms[key].read(text)
        except ValueError as error:
            raise ConfigurationError(
                f"write {key} as {forms[key].usage}, not {text!r}"
            ) from error
    return values
