"""Jobs that analyze offered dishes: prices, popularity, spelling variants and shared kitchens."""
