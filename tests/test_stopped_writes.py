"""A write stopped between any two steps leaves the table as before or as after it, once the store is opened again."""

import pytest

from stockyard.plans import loads
from stockyard.plans.store import TableStore
from tests.helpers import prices_df


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """Ends, as if the process had died, before its step number ``left``."""

    left = 1000

    def _step(self):
        if self.left == 0:
            raise Stopped
        self.left -= 1

    def _write(self, *args, **kwargs):
        self._step()
        super()._write(*args, **kwargs)

    def _mark(self, name, *marks):
        for mark in marks:
            self._step()
            super()._mark(name, mark)


OLD = [("A", 0, 1, 10), ("A", 40, 2, 10), ("B", 0, 3, 10), ("B", 0, 3, 10)]
NEW = [("A", 0, 5, 10), ("C", 1, 6, 10)]


def rows(frame):
    return sorted(map(str, frame.select("symbol", "date", "close_price").collect()))


def replace(store, old, batch):
    loads.load_stock_prices(store, batch, on_conflict="replace")


def rebuild(store, old, batch):
    store.rebuild("stock_prices", old.where("symbol = 'A'").unionByName(batch))


@pytest.mark.parametrize("write", [replace, rebuild])
@pytest.mark.parametrize("seeded", [True, False])
def test_stopped_at_any_step(spark, scratch, write, seeded):
    old, batch = prices_df(spark, OLD), prices_df(spark, NEW)

    def opened(root, left=1000):
        store = StoppingStore(spark, root)
        if seeded:
            store.seed("stock_prices", old)
        elif not store.exists("stock_prices"):
            store.append("stock_prices", old)
        store.left = left
        return store

    whole = opened(f"{scratch}/whole")
    before = rows(whole.read("stock_prices"))
    write(whole, old, batch)
    after, step = rows(whole.read("stock_prices")), 0
    assert before != after
    while True:
        root = f"{scratch}/{step}"
        try:
            write(opened(root, left=step), old, batch)
            break
        except Stopped:
            assert rows(opened(root).read("stock_prices")) in (before, after)
            again = opened(root)
            write(again, old, batch)
            assert rows(again.read("stock_prices")) == after
        step += 1
    assert step >= 3
