"""One-step-ahead forecasting with a two-layer LSTM per series: training, storage and inference.

Spark splits each series into blocks of bounded size (:mod:`~wattwarden.forecasting.blocks`) and
joins each block to its model. Only the computation within a block runs in NumPy.
"""
