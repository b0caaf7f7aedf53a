FROM {{first_touch_history}}
