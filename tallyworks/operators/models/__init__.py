"""Tree models, and forecasters that fit all time series in a table at once.

A forecaster takes ``history``, the training rows of each series, with the ``training_points`` and
``steps_ahead`` columns added by :func:`~tallyworks.operators.timeseries.features.holdout_split`. It
returns ``predicted`` for each series and each ``steps_ahead`` from 1 to the forecast horizon. Spark
aggregates the history into bounded-size summary statistics per series, and the models are fitted in
Python from those statistics alone.
"""
