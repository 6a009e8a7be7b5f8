"""Jobs over a data folder: passenger preparation, models and tuning, the CSV workflow,
loan applications, exports, and reference SQL used to check them."""
