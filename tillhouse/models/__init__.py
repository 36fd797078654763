"""Models fitted to orders: a revenue index, store segments, a forecast and expected prices."""
