"""Manually maintained rule lists that control booking eligibility and report routing."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.bookings import is_btc, is_cancelled
from tripledger.functions.reports import BTC, KEY_ACCOUNT, NON_BTC, Report

# Maps each rule list to the column it is matched against.
LIST_CELLS = {
    "denied_corporates": "corporate",
    "key_accounts": "corporate",
    "allowed_agents": "booking_by",
}

# Lists up to this size are inlined in the query plan as literals. Longer lists are joined.
MAX_INLINE_ENTRIES = 2_000

# Column holding the as-of date that `DatedRules` uses to evaluate a booking.
RULE_DAY = "rule_day"


def is_listed(cell: str, entries: DataFrame) -> Column:
    """Check whether the column named by `cell` exactly matches a value in that column of `entries`."""
    listed = entries.select(cell).dropna()
    head = listed.take(MAX_INLINE_ENTRIES + 1)
    if len(head) <= MAX_INLINE_ENTRIES:
        return F.col(cell).isin(sorted({entry for (entry,) in head}))
    # Negating a bare IN subquery would require a null-aware join, which compares all pairs.
    return F.coalesce(F.col(cell).isin(listed), F.lit(False))


@dataclass(frozen=True, eq=False)
class Rules:
    """The three rule lists, exposed as exact-match predicates on cleaned booking columns."""

    denied_corporates: DataFrame
    key_accounts: DataFrame
    allowed_agents: DataFrame

    def _is_listed(self, cell: str, entries: DataFrame) -> Column:
        return is_listed(cell, entries)

    @cached_property
    def is_denied(self) -> Column:
        """Whether the client is excluded from all reports, even if it is also a key account."""
        return self._is_listed("corporate", self.denied_corporates)

    @cached_property
    def is_key_account(self) -> Column:
        """Whether the client's bookings are routed to the cost-code report."""
        return self._is_listed("corporate", self.key_accounts)

    @cached_property
    def is_allowed_agent(self) -> Column:
        """Whether the agent's bookings are routed to the two payment reports."""
        return self._is_listed("booking_by", self.allowed_agents)

    @property
    def is_eligible(self) -> Column:
        """Whether the booking passes the status filter and the deny-list."""
        return ~is_cancelled() & ~self.is_denied

    @property
    def is_routed(self) -> Column:
        """Whether the booking is routed to at least one report."""
        return self.is_key_account | self.is_allowed_agent

    @property
    def routes(self) -> Column:
        """Array of the booking's routes (zero to two), with the key account route first."""
        payment_route = F.when(is_btc(), BTC.route).otherwise(NON_BTC.route)
        no_routes = F.array().cast("array<string>")
        return F.concat(
            F.when(self.is_key_account, F.lit([KEY_ACCOUNT.route])).otherwise(
                no_routes
            ),
            F.when(self.is_allowed_agent, F.array(payment_route)).otherwise(no_routes),
        )

    def belongs_on(self, report: Report) -> Column:
        """Check whether the booking is routed to `report`, regardless of its other routes."""
        if report is KEY_ACCOUNT:
            return self.is_key_account
        return self.is_allowed_agent & (is_btc() == (report is BTC))


class DatedRules(Rules):
    """Rules with entries effective from `valid_from` to `valid_to` inclusive. Null is unbounded."""

    @classmethod
    def of(cls, entries: DataFrame) -> "DatedRules":
        """Build the rules from a table of `list_name`, `entry`, `valid_from` and `valid_to`."""
        return cls(
            **{name: entries.filter(F.col("list_name") == name) for name in LIST_CELLS}
        )

    def _is_listed(self, cell: str, entries: DataFrame) -> Column:
        as_of_date = F.col(RULE_DAY).outer()
        has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_date)
        has_not_expired = F.isnull("valid_to") | (F.col("valid_to") >= as_of_date)
        matches_entry = F.col("entry") == F.col(cell).outer()
        return entries.filter(matches_entry & has_started & has_not_expired).exists()
