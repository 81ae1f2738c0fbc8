"""spendcast: next-day spend forecasts from game activity logs, built on Spark.

The library turns raw activity logs of an online role-playing game (currency
use, upgrades, dungeon runs, missions, login sessions and payments) into dense
per-player, per-day feature panels, reshapes them into labelled sliding
windows, trains gradient-boosted trees with Spark MLlib and exports one
forecast per player.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.

Layout:

* ``sources``   - declared schemas, table readers, CSV submission sinks
* ``functions`` - column expressions (event day, deltas, tiers, log target)
* ``operators`` - cleaning, daily aggregates, panels, windows, reports
* ``models``    - feature assembly, scaling, splits, boosted trees, metrics
* ``streaming`` - incremental and streaming maintenance of daily tables
* ``plans``     - end-to-end jobs that take a Spark session and a data folder
"""

from spendcast.config import FORECAST_WEEK, PRICE_TIERS, Week

__all__ = ["FORECAST_WEEK", "PRICE_TIERS", "Week"]
