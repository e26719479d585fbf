-- uses: growth_forecast
SELECT total_voyages FROM growth_forecast
