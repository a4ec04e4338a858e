"""Registry of streaming jobs by name."""

from datetime import date

from wattloom.channels import DEFAULT_TIME_ZONE
from wattloom.sources.tables import DataFolder
from wattloom.streaming import meters, weather
from wattloom.streaming.forecast_errors import ForecastErrors
from wattloom.streaming.job import StreamingJob
from wattloom.streaming.power_with_weather import PowerWithWeather
from wattloom.streaming.staging import StreamingStage

_METER_JOBS = {
    "stage-readings": StreamingStage,
    "hourly-power": meters.HourlyPower,
    "closed-hours": meters.ClosedHours,
    "latest-samples": meters.LatestSamples,
    "rolling-demand": meters.RollingDemand,
    "appliance-switches": meters.ApplianceSwitches,
    "meter-sessions": meters.MeterSessions,
}
_WEATHER_JOBS = {
    "clean-weather": weather.WeatherFromPages,
    "weather-coverage": weather.WeatherCoverage,
}

JOB_NAMES = (*_METER_JOBS, *_WEATHER_JOBS, "power-with-weather", "forecast-errors")


def prepare_job(
    name: str,
    data: DataFolder,
    root: str,
    time_zone: str = DEFAULT_TIME_ZONE,
    since: date | None = None,
) -> StreamingJob:
    """Build the named job from ``JOB_NAMES``, ready to start. Only ``forecast-errors`` requires ``since``."""
    if name in _METER_JOBS:
        return _METER_JOBS[name](data.spark, root, time_zone)
    if name == "power-with-weather":
        return PowerWithWeather(data.spark, root, data.table("houses"), time_zone)
    if name == "forecast-errors":
        if since is None:
            raise ValueError("forecast-errors needs the date from which to score.")
        job = ForecastErrors(data.spark, root, since)
        job.fix_forecast(data.hours("ap_total"))
        return job
    return _WEATHER_JOBS[name](data.spark, root)
