-- uses: growth_forecast
SELECT first_year, last_year, history_years FROM growth_forecast
