{{eligible_payments}}
