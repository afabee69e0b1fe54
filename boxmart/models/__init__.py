"""Rating, forecasting and player profile models fitted on the star schema."""
