SELECT *, 'menu_day' || weekday AS form_column FROM {{tab_dates}}
