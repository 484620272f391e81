"""Model queries over a folder of tables. Forecasts hold out the latest data and return it for comparison."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewledger.defaults import LATEST_LOADED_DATE
from viewledger.functions.dates import midnight
from viewledger.marts.star import StarDay
from viewledger.models import channels, engagement, forecasts
from viewledger.schemas import DIM_VIDEO, FACTS
