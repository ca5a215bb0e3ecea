"""Reusable DataFrame operators. Each takes DataFrames and column names and
returns a DataFrame with a fixed schema; nothing collects input rows."""
