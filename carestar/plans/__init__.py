"""Job plans: the star model, refresh and load jobs, reports and analyses."""
