"""Spark jobs that turn weather-station and soil-sensor readings into daily products."""
