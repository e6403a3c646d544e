"""Tariff rules for calculating courier pay from the courier's rating and the order amount."""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Band:
    """A pay band: couriers with an average rating under `below` earn `share` of each order, but at least `floor`."""

    below: Decimal | None
    share: Decimal | None
    floor: Decimal


@dataclass(frozen=True)
class Tariff:
    """Pay bands in ascending order of rating, and the company's fees.

    The last band has no upper bound and also applies to unrated couriers. An order without a
    courier is paid a flat `unassigned_pay`. `fee_share` is the fraction of the order total charged as the
    company's processing fee, and `tip_share` is the fraction of tips paid to the courier.
    """

    bands: tuple[Band, ...]
    unassigned_pay: Decimal = Decimal("200")
    fee_share: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")

    def __post_init__(self) -> None:
        if not self.bands or self.bands[-1].below is not None:
            raise ValueError("the last band must have no upper bound")
        bounds = [band.below for band in self.bands[:-1]]
        shares = [band.share for band in self.bands]
        floors = [band.floor for band in self.tiers]
        numbers = (*bounds, *shares, *floors, self.fee_share, self.tip_share)
        if not all(isinstance(number, Decimal | int) for number in numbers):
            raise ValueError(
                "every bound but the last, every share and every floor must be an exact number"
            )
        if bounds != sorted(set(bounds)):
            raise ValueError("band bounds must be strictly ascending")
        if any(share < 0 or share * 10_000 % 1 for share in shares):
            raise ValueError(
                "shares must be whole hundredths of a percent, none of them negative"
            )
        if any(floor < 0 or floor * 100 % 1 for floor in floors):
            raise ValueError("floors must be whole cents, none of them negative")
        if not (0 <= self.fee_share <= 1 and 0 <= self.tip_share <= 1):
            raise ValueError("the fee share and the tip share must lie between 0 and 1")

    @classmethod
    def of(cls, *bands: tuple[str | None, str, str], **overrides: str) -> Tariff:
        """Build a tariff from `(below, share, floor)` tuples, given as strings to avoid floating-point error."""
        return cls(
            tuple(
                Band(
                    None if upper_bound is None else Decimal(upper_bound),
                    Decimal(share),
                    Decimal(floor),
                )
                for upper_bound, share, floor in bands
            ),
            **{name: Decimal(value) for name, value in overrides.items()},
        )

    @classmethod
    def from_json(cls, text: str) -> Tariff:
        """Parse a JSON object of tariff fields, with `bands` as a list of objects. Numbers are read as `Decimal`."""
        fields = json.loads(text, parse_float=Decimal, parse_int=Decimal)
        try:
            bands = tuple(Band(**{"below": None, **band}) for band in fields["bands"])
            return cls(**{**fields, "bands": bands})
        except (KeyError, TypeError) as error:
            raise ValueError(f"not a tariff: {error!r}") from error

    @property
    def share_decimals(self) -> int:
        """The decimal scale for reporting shares: 2, or 4 if any share is not a whole percentage."""
        return 4 if any(band.share * 100 % 1 for band in self.bands) else 2

    @property
    def tiers(self) -> tuple[Band, ...]:
        """All pay tiers, indexed by tier number: 0 for unassigned orders, then the bands starting at 1."""
        return (Band(None, None, self.unassigned_pay), *self.bands)


# The current tariff: upper bound on the average rating, share of the order amount, minimum pay per order.
STANDARD_TARIFF = Tariff.of(
    ("4", "0.05", "100"),
    ("4.5", "0.07", "150"),
    ("4.9", "0.08", "175"),
    (None, "0.10", "200"),
)
