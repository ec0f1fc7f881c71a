"""Default settings for exchange-rate data: currencies, pivot currency and history start date."""

from datetime import date

# The currency that every feed quotes against.
PIVOT_CURRENCY = "EUR"

# The configured currencies and the names that seed a new currency dimension.
CURRENCY_NAMES = {
    "NOK": "Norwegian Krone",
    "EUR": "Euro",
    "SEK": "Swedish Krona",
    "PLN": "Polish Zloty",
    "RON": "Romanian Leu",
    "DKK": "Danish Krone",
    "CZK": "Czech Koruna",
}
CURRENCIES = tuple(CURRENCY_NAMES)

START_DATE = date(2024, 1, 1)
