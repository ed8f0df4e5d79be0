"""Seasonal demand forecasting for shop categories on PySpark.

Keyword search-volume feeds are merged, rolled up through a category
taxonomy, shared keywords are divided between segments, a month-of-year
seasonal index is removed, each segment's trend is forecast six months
ahead and the index is applied again.  See :mod:`demandcast.plans` for
runnable jobs and :mod:`demandcast.operators` for the DataFrame operators.
"""

from demandcast.config import ForecastConfig

__all__ = ["ForecastConfig"]
