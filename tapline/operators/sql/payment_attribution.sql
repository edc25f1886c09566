select pay_date, total, user_id, value_prop,
       case when tap is not null then 'tap' when print is not null then 'print' else 'none' end as touch,
       coalesce(tap, print) as touch_day,
       cast(pay_date - coalesce(tap, print) as integer) as lag_days
from (select p.*,
             (select max(t.day) from taps t
              where t.user_id = p.user_id and t.event_data.value_prop = p.value_prop
                and t.day between p.pay_date - 21 and p.pay_date) as tap,
             (select max(i.day) from prints i
              where i.user_id = p.user_id and i.event_data.value_prop = p.value_prop
                and i.day between p.pay_date - 21 and p.pay_date) as print
      from pays p)
