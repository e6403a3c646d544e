-- uses: courier_rewards
SELECT this.courier_id, this.settlement_year, this.settlement_month, this.reward,
       sum(coalesce(this.reward, 0)) OVER (
           PARTITION BY this.courier_id, this.settlement_year ORDER BY this.order_month
       )::DECIMAL(24, 2) AS ytd_reward,
       (this.reward - earlier.reward)::DECIMAL(16, 2) AS reward_change
FROM courier_rewards AS this
LEFT JOIN courier_rewards AS earlier
    ON earlier.courier_id = this.courier_id AND earlier.order_month + INTERVAL 1 MONTH = this.order_month
