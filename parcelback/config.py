"""Column names, date ranges and constants shared by all jobs."""

from dataclasses import dataclass
from datetime import date, timedelta

ORDER = "deliveryorder_id"
ITEM = "item_id"
DATE = "order_create_date"
PRICE = "order_price"
LABEL = "is_return"
MICROCAT = "microcat_name"
MODEL = "model_name"
SCORE = "prob_return"
AS_OF = "as_of_date"

ORDER_ITEM_KEY = [ORDER, ITEM]
LINE_IDS = [ORDER, ITEM, DATE]
SPLITS = ("train", "holdout", "test")

ENTITIES = {"buyer": "buyer_id", "seller": "seller_id", "item": ITEM}
DIMENSIONS = {"microcat": MICROCAT, "city": "city"}
WINDOW_DAYS = (30, 7)
SEED = 42

# Each task builds a sketch and a single task merges them all, so the sketch count must not grow with the input.
MAX_SKETCHES = 4096


@dataclass(frozen=True)
class Calendar:
    """Train, holdout and test date boundaries. Labels exist before `test_start`; `test_end` is the last day scored."""

    train_start: date = date(2025, 7, 1)
    holdout_start: date = date(2025, 9, 21)
    test_start: date = date(2025, 10, 1)
    test_end: date = date(2025, 10, 10)

    def __post_init__(self) -> None:
        if (
            not self.train_start
            <= self.holdout_start
            <= self.test_start
            <= self.test_end
        ):
            raise ValueError(f"periods must run train, holdout, test: {self}")

    @property
    def last_labelled_day(self) -> date:
        return self.test_start - timedelta(days=1)

    @property
    def after_test(self) -> date:
        return self.test_end + timedelta(days=1)


@dataclass(frozen=True)
class Smoothing:
    """Parameters for shrinking a return rate towards `prior`, with a pseudo-count of `strength` order lines."""

    prior: float = 0.0456
    strength: float = 100.0

    def __post_init__(self) -> None:
        if self.strength <= 0 or not 0 <= self.prior <= 1:
            raise ValueError(f"strength must be positive and prior a rate: {self}")


CALENDAR = Calendar()
SMOOTHING = Smoothing()
BUYER_SMOOTHING = Smoothing(strength=20.0)
