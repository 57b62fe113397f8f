"""Fund NAV from state that a stream keeps per fund.

A fund's events lie in the state by calendar month, each month with its closing balance: the last
valuation and the flows since.  A new event rewrites its month.  Later months are read only as long
as the closing balance before them has changed, which ends at the next valuation.  So the work for a
file follows its own events, not the length of the history.

This suits a few funds with very long ledgers.  Each event takes several calls between Python and
Spark, so ``streams.stream_fund_nav``, for many funds, keeps whole ledgers in an aggregation instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal
from typing import Any, NamedTuple

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from navspark.plans.nav import FLOW_TYPES

REVISION_SCHEMA = "fund_name string, date date, nav decimal(24,9), counts boolean"
_MONTH_SCHEMA = (
    "events array<struct<date:date,type:string,index:bigint,amount:decimal(24,9)>>, "
    "valued boolean, value decimal(24,9), flows decimal(38,9)"
)
_LIMIT = Decimal(10) ** 15


class Balance(NamedTuple):
    """Whether there was a valuation, its amount (possibly NULL), and the flows since."""

    valued: bool
    value: Decimal | None
    flows: Decimal


OPENING = Balance(False, None, Decimal(0))


def _money(amount: Decimal) -> Decimal | None:
    """NULL beyond the range of amounts."""
    return amount if abs(amount) < _LIMIT else None


def newer(event: tuple, other: tuple | None) -> bool:
    """Whether ``event`` replaces ``other``; both are (version index, amount), of which NULL is lowest."""
    return other is None or [(v is not None, v or 0) for v in event] > [(v is not None, v or 0) for v in other]


def month_navs(events: dict[tuple, tuple], balance: Balance) -> tuple[list[tuple], Balance]:
    """(date, NAV, whether there is one) for each event date of a month that opens with ``balance``,
    and the closing balance.  ``events`` maps (date, type) to (version index, amount)."""
    days: dict[dt.date, dict] = {}
    for (date, kind), (_, amount) in events.items():
        days.setdefault(date, {})[kind] = amount
    rows = []
    for date in sorted(days):
        day = days[date]
        if "Valuation" in day:
            balance = Balance(True, day["Valuation"], Decimal(0))
        else:
            balance = balance._replace(flows=balance.flows + sum(day.get(kind) or 0 for kind in FLOW_TYPES))
        flows = _money(balance.flows)
        counts = balance.value is not None
        rows.append((date, _money(balance.value + flows) if counts and flows is not None else None, counts))
    return rows, balance


class FundNavState(StatefulProcessor):
    """Takes a fund's new events and returns its revised NAVs (``REVISION_SCHEMA``)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.calendar = handle.getValueState("calendar", "months array<int>")
        self.ledger = handle.getMapState("ledger", "month int", _MONTH_SCHEMA)

    def _read(self, month: int) -> tuple[dict[tuple, tuple], Balance | None]:
        if not self.ledger.containsKey((month,)):
            return {}, None
        events, valued, value, flows = self.ledger.getValue((month,))
        return {(e[0], e[1]): (e[2], e[3]) for e in events}, Balance(valued, value, flows)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        arrived: dict[int, dict[tuple, tuple]] = {}
        for row in rows:
            date = row.transaction_date
            events = arrived.setdefault(date.year * 12 + date.month, {})
            event, version = (date, row.transaction_type), (row.transaction_index, row.transaction_amount)
            if newer(version, events.get(event)):
                events[event] = version
        known = list(self.calendar.get()[0]) if self.calendar.exists() else []
        months = sorted({*known, *arrived})
        if len(months) > len(known):
            self.calendar.update((months,))

        balance = None
        for at, month in enumerate(months):
            if month not in arrived and balance is None:
                continue
            events, closing = self._read(month)
            new = {e: v for e, v in arrived.get(month, {}).items() if newer(v, events.get(e))}
            if not new and balance is None:
                continue
            if balance is None:
                balance = self._read(months[at - 1])[1] if at else OPENING
            events |= new
            revised, balance = month_navs(events, balance)
            stored = [(date, kind, index, amount) for (date, kind), (index, amount) in events.items()]
            self.ledger.updateValue((month,), (stored, *balance))
            for date, nav, counts in revised:
                yield Row(fund_name=key[0], date=date, nav=nav, counts=counts)
            if balance == closing:
                balance = None

    def close(self) -> None:
        pass
